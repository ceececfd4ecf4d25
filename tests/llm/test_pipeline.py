"""The whole pipeline over small made-up tables, with odd rows and with none."""

from __future__ import annotations

import random

import corpus_pipeline

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"
LABELS = "doc_id long, quality int, toxic int"


def run(spark, folder, documents, labels):
    folder.mkdir()
    for name, rows, schema in (("documents", documents, DOCUMENTS), ("labels", labels, LABELS)):
        spark.createDataFrame(rows, schema).write.parquet(str(folder / f"{name}.parquet"))
    return corpus_pipeline.run(spark, str(folder)).collect()


def test_rows_that_come_out(spark, tmp_path):
    # Made-up prose is good and runs of signs are poor; every document is labelled.
    r = random.Random(2)
    words = "the river runs past old mills and quiet farms toward a wide sea under grey clouds in early spring".split()
    good = {i: " ".join(r.choices(words, k=r.randrange(60, 300))) for i in range(0, 300)}
    poor = {i: " ".join(r.choices(["%%%", "$$$ buy", "|", "###"], k=200)) for i in range(300, 400)}
    copies = {i: good[i - 400] for i in range(400, 450)}
    secret = {500: good[7][:50] + " password = made0up1secret2value " + " ".join(r.choices(words, k=90))}
    rows = [(i, text, "en", "web", len(text)) for texts in (good, poor, copies, secret) for i, text in texts.items()]
    odd = [(601, None, None, None, None), (602, "", "en", "web", 0), (603, "sea " * 40_000, "en", "web", 160_000), rows[0], (None, good[9] + " more", "en", "web", 1)]
    labels = [(i, int(i not in poor), 0) for i in (*good, *poor, *copies)]
    found = run(spark, tmp_path / "odd", rows + odd, labels)
    ids = {x["doc_id"] for x in found}
    # Poor documents and second copies go; nearly all others stay, each id of a text in exactly one piece.
    assert len(ids & set(poor)) <= 2 and not ids & set(copies) and len(ids & set(good)) >= 290 and 500 in ids
    for doc in ids - {None}:
        pieces = sorted({(x["start"], x["length"]) for x in found if x["doc_id"] == doc})
        assert pieces[0][0] == 0 and all(a + n == b for (a, n), (b, _) in zip(pieces, pieces[1:]))


def test_no_documents(spark, tmp_path):
    assert run(spark, tmp_path / "empty", [], []) == []
