"""Fingerprints, surrogates, address verdicts, secrets and quality on made-up text."""

from __future__ import annotations

import random

import numpy as np
import pytest

from sondekit.llm import quality, secrets, surrogates, url_filter, winnowing


def plain_marks(text: str, gram: int, window: int) -> list[tuple[int, int]]:
    """Winnowing as defined: the rightmost smallest hash of each window, each once."""
    codes = np.array([ord(c) for c in text], np.uint32)
    hashes = winnowing.gram_hashes(codes, gram).tolist()
    width, found = min(window, len(hashes)), []
    for start in range(len(hashes) - width + 1):
        at = min(range(start, start + width), key=lambda i: (hashes[i], -i))
        if (hashes[at], at) not in found:
            found.append((hashes[at], at))
    return found


@pytest.mark.parametrize("gram, window", [(16, 32), (5, 7), (8, 1)])
def test_marks_are_the_rightmost_smallest_hash_of_each_window(gram, window):
    text = "".join(random.Random(gram).choices("ab ", k=300)) + "z" * 80
    found = winnowing.marks(text, gram, window)
    assert [(int(m >> np.uint64(32)), int(m & np.uint64(2 ** 32 - 1))) for m in found] == plain_marks(text, gram, window)


def test_a_shared_passage_leaves_a_shared_mark():
    letters = random.Random(5)
    passage = "".join(letters.choices("abcdefgh", k=winnowing.GRAM + winnowing.WINDOW - 1))
    texts = ["".join(letters.choices("ijklmnop", k=200)) + passage + "".join(letters.choices("qrstuvwx", k=n)) for n in (0, 90)]
    assert winnowing.likeness(*map(winnowing.marks, texts)) > 0


def test_fingerprints_of_odd_rows(odd, empty):
    columns, pairs = {"score": "text"}, {"same": ("text", "text"), "other": ("text", "lang")}
    rows = winnowing.add_fingerprints(odd, columns, pairs).collect()
    assert len(rows) == odd.count() and all(r["same"] == 1 and 0 <= r["other"] <= 1 for r in rows)
    assert rows[0]["score"] == rows[5]["score"] and rows[1]["score"] == rows[2]["score"] == ""
    assert winnowing.add_fingerprints(empty, columns, pairs).count() == 0


@pytest.mark.parametrize("size", [1, 2, 10, 1000])
def test_the_ring_moves_every_value_to_a_free_one(size):
    moved = [surrogates.another(i, size, "key") for i in range(size)]
    assert sorted(moved) == list(range(size))
    assert size == 1 or all(a != b for a, b in enumerate(moved))


def test_surrogates_stay_distinct_and_keep_their_kind():
    # Made-up card numbers: every ending of one number, of which one in ten has a right check digit.
    cards = [f"411111111111{i:04d}" for i in range(300)]
    new = [surrogates.surrogate("card", c, "key") for c in cards]
    assert len(set(new)) == len(cards) and not set(new) & set(cards)
    assert [surrogates.check_digit_holds(c) for c in new] == [surrogates.check_digit_holds(c) for c in cards]
    women = surrogates.FIRST_NAMES[0]
    assert surrogates.surrogate("name", "Anna Berg", "key").split()[0].lower() in set(women) - {"anna"}
    assert surrogates.surrogate("phone", "+1 (017) 555-7713", "key")[:4] == "+1 ("


@pytest.mark.parametrize("number", [
    # Made-up numbers in German, French, British and American writing.
    "+49 30 1234567", "+49 (0)30 1234567", "+49 30 / 1234567", "030 1234567", "030/1234567", "030 123456", "(030) 1234567",
    "+33 6 12 34 56 78", "+33.6.12.34.56.78", "06 12 34 56 78", "+33 (0)6 12 34 56 78",
    "+44 20 7946 0958", "+44 (0)20 7946 0958", "020 7946 0958", "(020) 7946 0958", "+44 7700 900123",
    "+1 (017) 555-7713", "212-555-0199", "+1.2125550199", "+493012345678"])
def test_whole_phone_numbers_are_found(number):
    text = f"Call {number}, or write."
    assert [(text[a:b], kind) for a, b, kind in surrogates.entities(text)] == [(number, "phone")]
    assert surrogates.surrogate("phone", number, "key") != number


@pytest.mark.parametrize("text, found", [
    # Made-up numbers with others right behind them.
    ("+1 (826) 555-4081 190.137.223.204", ["+1 (826) 555-4081", "190.137.223.204"]),
    ("+49 30 1234567 190.137.223.204", ["+49 30 1234567", "190.137.223.204"]),
    ("+1 (212) 555-0199 2024", ["+1 (212) 555-0199"]), ("+1 212 555 0199 12", ["+1 212 555 0199"])])
def test_a_phone_number_leaves_what_follows(text, found):
    assert [text[a:b] for a, b, _ in surrogates.entities(text)] == found


def test_the_key_comes_from_the_session(spark):
    assert surrogates.session_key(spark) != surrogates.session_key(spark)
    spark.conf.set(surrogates.KEY_SETTING, "from the settings")
    assert surrogates.session_key(spark) == "from the settings"
    spark.conf.unset(surrogates.KEY_SETTING)


@pytest.mark.parametrize("text, name", [
    # Made-up people.
    ("so Jennifer Wilson said", "Jennifer Wilson"), ("that William H. Brown came", "William H. Brown"),
    ("mit Jürgen Müller-Lang dort", "Jürgen Müller-Lang"), ("chez Jean-Pierre Dubois hier", "Jean-Pierre Dubois"),
    ("con Juan Carlos Ortega ayer", "Juan Carlos Ortega"), ("это Виктория Петрова там", "Виктория Петрова"),
    ("by Kevin O'Hara now", "Kevin O'Hara"), ("with William James today", "William James"),
    ("Name: Xanthor Quibble, 40", "Xanthor Quibble"), ("Name: Xanthor", "Xanthor"), ("Contact: Xanthor Quibble", "Xanthor Quibble")])
def test_names_without_a_title_are_found(text, name):
    assert [(text[a:b], kind) for a, b, kind in surrogates.entities(text)] == [(name, "name")]
    new = surrogates.surrogate("name", name, "key")
    assert not set(name.split()) & set(new.split())


def test_each_first_name_stands_in_one_list():
    names = [name for names in surrogates.FIRST_NAMES for name in names]
    assert len(set(names)) == len(names)


@pytest.mark.parametrize("text", ["Contact: Sales", "The Old Mill", "on 01.02.2024 10.30", "at 2024-01-15 12", "from +12.5 13.7 14.2 to 9", "01/02/2024 12", "1234567 people",
                                  "+5 to 10"])
def test_other_words_and_numbers_stay(text):
    assert surrogates.entities(text) == []


def test_personal_data_is_replaced_alike_in_every_document(spark, odd, empty):
    # Made-up contact data.
    texts = ["Write to jo.doe@mail.example.com or +1 (212) 555-0199.", "jo.doe@mail.example.com wrote from 10.1.2.3"]
    rows = surrogates.replace_personal_data(spark.createDataFrame([(t,) for t in texts], "text string"), "key").collect()
    assert rows[0]["entities"]["email"] == rows[0]["entities"]["phone"] == rows[1]["entities"]["ip"] == 1
    assert rows[0]["text"].split()[2] == rows[1]["text"].split()[0] != "jo.doe@mail.example.com"
    assert not any(x in r["text"] for r in rows for x in ("555-0199", "10.1.2.3"))
    same = surrogates.replace_personal_data(odd, "key", count="score").collect()
    assert [r["text"] for r in same] == [r["text"] for r in odd.collect()]
    assert surrogates.replace_personal_data(empty, "key").count() == 0


def test_address_verdicts(spark):
    # Made-up addresses.
    cases = {
        "http://WWW.Example.com/en/1": ("www.example.com", "/en/1", "www.example.com/en/", "allow"),
        "http://a.example.com/en/1?q": ("a.example.com", "/en/1", "example.com/en/", "block"),
        "http://myexample.com/en/1": ("myexample.com", "/en/1", "com/", "allow"),
        "http://a.com": ("a.com", "", None, "allow"),
        "http://x.net/fr": ("x.net", "/fr", None, "allow"),
        "http://x.org/casino": ("x.org", "/casino", None, "block"),
        "http://x.org/casinos": ("x.org", "/casinos", None, "allow"),
        "http://x.org/free-free": ("x.org", "/free-free", None, "allow"),
        "http://x.org/free?bets": ("x.org", "/free", None, "block"),
        "x.org/plain": ("", "", None, "allow"), "": ("", "", None, "allow"), None: ("", "", None, "allow"),
    }
    pages = spark.createDataFrame([(i, u, "h") for i, u in enumerate([*cases, None])], "page_id long, url string, host string")
    rows = url_filter.judge_urls(pages).orderBy("page_id").collect()
    assert [(r["host"], r["path"], r["rule"], r["verdict"]) for r in rows] == [*cases.values(), cases[None]]
    assert url_filter.judge_urls(pages.limit(0)).count() == 0


def test_terms_from_a_table_against_splitting_addresses(spark):
    # Made-up terms and addresses; a plain version cuts addresses at everything that is no letter or digit.
    terms = {"alpha": True, "be": False, "ga": False, "be-ga": False}
    table = spark.createDataFrame([*terms.items(), ("", True), (None, False), ("ga", False)], "term string, strict boolean")
    r = random.Random(6)
    urls = ["http://x.org/" + "".join(r.choices(["alpha", "be", "ga", "-", "/", "é", "1", "BE"], k=r.randrange(7))) for _ in range(400)]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    found = {x["page_id"]: x for x in url_filter.judge_urls(pages, **url_filter.vocabulary(table)).collect()}
    for i, url in enumerate(urls):
        marked = "".join(c if c.isalnum() else f" {c} " for c in url.lower())
        hits = {t for t in terms if f" {' - '.join(t.split('-'))} " in f" {marked} ".replace("  ", " ")}
        strict, soft = sum(terms[t] for t in hits), sum(not terms[t] for t in hits)
        assert (found[i]["strict_hits"], found[i]["soft_hits"]) == (strict, soft), url
        assert found[i]["verdict"] == ("block" if strict or soft >= 2 else "allow")


def test_pattern_spans_count_code_points_and_drop_short_values():
    # Made-up credentials.
    text = "😀 password=short token: 'abcdefgh' " + "AKIA" + "B2" * 6 + " " + "0a" * 16 + " secret=token:abcdefgh"
    found = [(kind, text[a:b]) for a, b, kind in secrets.pattern_spans(text)]
    assert found == [("assign", "token: 'abcdefgh"), ("access", "AKIA" + "B2" * 6), ("hex", "0a" * 16)]


def test_the_network_learns_what_stands_before_a_key(spark, odd, empty):
    # Made-up findings: the same random runs are secrets behind one word and harmless behind another.
    r = random.Random(2)
    runs = ["".join(r.choices("abcdef0123456789", k=20)) + "a1" for _ in range(600)]
    texts = [("credential " if i % 2 else "checksum of ") + run + " follows" for i, run in enumerate(runs)]
    windows = [secrets.window(t, *secrets.candidates(t)[0]) for t in texts]
    verdicts = np.arange(600) % 2
    model = secrets.fit(windows[:500], verdicts[:500])
    assert ((model.scores(windows[500:]) >= model.threshold) == verdicts[500:]).mean() > 0.9
    clean = secrets.redact(spark.createDataFrame([(texts[1],), (texts[0],)], "text string"), model).collect()
    assert [c["text"] for c in clean] == ["credential [SECRET] follows", texts[0]]
    assert all(not row["score"] for row in secrets.find_secrets(odd, model, "score").collect())
    assert secrets.redact(empty, None).count() == 0
    assert secrets.corpus_model(empty) is None


def test_the_whole_candidate_is_read(monkeypatch):
    # Made-up runs: what makes the secret stands far behind the first 40 characters.
    r = random.Random(4)
    runs = ["".join(r.choices("abc123", k=30)) + ("Q9Q9Q9" if i % 2 else "b2b2b2") for i in range(400)]
    model = secrets.fit([secrets.window(run, 0, len(run), secrets.INSIDE) for run in runs], np.arange(400) % 2)
    long = [("a1b2c3" * 5000)[:n] + end + "c3" * 50 for n in (60, 700, 20_000) for end in ("b2b2b2", "Q9Q9Q9")]
    windows = [secrets.window(f"{run} end", 0, len(run)) for run in long]
    scores = model.scores(windows)
    assert (scores[1::2] > scores[::2] + 0.1).all()
    monkeypatch.setattr(secrets, "CHARS_AT_ONCE", 90)
    assert model.scores(windows) == pytest.approx(scores)


def test_keys_without_a_keyword_are_found():
    # Made-up credentials in made-up text.
    r = random.Random(9)
    prose = lambda: " ".join(r.choices("the river runs past old mills and quiet farms".split(), k=6))
    harmless = lambda: r.choice(("mail{}.example.com", "/usr/share/doc/part{}", "chapter-{}-of-the-book")).format(r.randrange(99))
    texts = [f'{prose()} token = "{r.getrandbits(160):040x}" {prose()} {harmless()} {prose()}' for _ in range(600)]
    rows = [row for text in texts for row in secrets.verdicts(text)]
    model = secrets.fit([w for w, _ in rows], np.array([v for _, v in rows]))
    letters = "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789"
    keys = [start + "".join(r.choices(letters, k=36)) for start in ("ghp_", "wJa7") for _ in range(50)]
    found = [secrets.all_spans(f"{prose()} {key} {prose()}", model) for key in keys]
    assert np.mean([len(x) == 1 and x[0][2] == "model" for x in found]) > 0.9
    assert np.mean([bool(secrets.all_spans(f"{prose()} {harmless()} {prose()}", model)) for _ in range(100)]) < 0.05


def test_a_text_is_encoded_alike_alone_and_between_others():
    texts = ["", "a", "ab", "abc", "x" * 513, "漢", "the sea"]
    together, passages = quality.passage_counts(texts)
    alone = np.concatenate([quality.passage_counts([t])[0] for t in texts])
    assert (together == alone).all() and passages.sum() == len(alone)


def test_quality_is_learned_from_passages_and_holds_on_unseen_documents(spark, odd, empty):
    # Made-up documents: poor ones hold some passages of signs among good prose.
    r = random.Random(3)
    good = lambda n: " ".join(r.choices("the river runs past old mills and quiet farms toward a wide sea".split(), k=n))
    junk = lambda n: " ".join(r.choices(("%%%", "$$$ buy", "|", "###"), k=n))
    rows = [(i, good(150) + (junk(200) if i % 2 else good(150)) + good(r.randrange(1, 200)), (i + 1) % 2) for i in range(600)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    model = quality.train(documents.where("doc_id < 400"), documents.select("doc_id", "quality"))
    kept = {x["doc_id"] for x in quality.keep_accepted(documents.where("doc_id >= 400"), model).collect()}
    assert np.mean([(i in kept) == bool(q) for i, _, q in rows[400:]]) > 0.95
    scored = quality.score_documents(odd, model).collect()
    assert len(scored) == odd.count() and all(0 <= x["score"] <= 1 for x in scored)
    assert scored[1]["score"] == scored[2]["score"]
    assert quality.score_documents(empty, model).count() == 0
    alone = quality.train(documents, documents.where("quality = 1").select("doc_id", "quality"))
    assert alone.scores(["any"])[0] > 0.5
