"""Replace personal data in text by surrogates of the same kind.

Every address, number or name is mapped by a keyed permutation of all values of its own shape, so a
surrogate keeps length, letter case, script and separators.  The permutation has no fixed point and is
one to one: different originals never share a surrogate, and the same original gets the same surrogate in
every document, without any table of what was seen.  Where only some values of a shape are allowed (card
numbers with a right check digit, names that are not common first names) it is applied again until the
value is allowed, which keeps it one to one.  Common first names are exchanged within their gender and script.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from functools import lru_cache
from hashlib import blake2b
from secrets import token_hex

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sondekit.llm.common import free_name
from sondekit.llm.first_names import FIRST_NAMES
from sondekit.sources.tables import read_table

KINDS = ("email", "iban", "ip", "card", "ssn", "phone", "name")
# The session setting that holds the secret key of registered runs.
KEY_SETTING = "spark.sondekit.surrogates.key"

NAME_LISTS = {name: names for names in FIRST_NAMES for name in names}
TITLES = r"Mr|Mrs|Ms|Miss|Dr|Prof|Herr|Frau|Monsieur|Madame|Mme|Señora?|Sra?|Г-н|Г-жа"

# Letters that stand in for each other: a vowel for a vowel, a consonant for a consonant, within a script.
LETTERS = ("aeiou", "bcdfghjklmnpqrstvwxyz", "àâäáãèéêëìíîïòóôöõùúûü", "çñß", "аеиоуыэюя", "бвгджзклмнпрстфхцчшщ",
           "αεηιουω", "βγδζθκλμνξπρστφχψ")
ALPHABETS = {c: alphabet for alphabet in ("0123456789", *LETTERS) for c in alphabet}

EMAIL = re.compile(r"[\w.%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
DIGITS = re.compile(r"""(?<![\w.])(?:
    (?P<ip>(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?![\w]|\.\d))
  | (?P<card>\d(?:[ -]?\d){12,18}(?![\w-]))
  | (?P<ssn>\d{3}-\d\d-\d{4}(?![\w-]))
  | (?P<phone>(?:
        \+1[ .-]?(?:\(\d{3}\)|\d{3})[ .-]?\d{3}[ .-]?\d{4}
      | \+(?!1|\d+\.\d+[ ]\d+\.\d)\d{1,3}(?:[ .-]?\(\d{1,5}\))?(?:[ .-]?\d{1,5}[ ]?/)?(?:[ .-]?\d){4,12}  # not decimals in a row
      | \(\d{1,5}\)(?:[ ]?/)?(?:[ .-]?\d){4,12}
      | 0\d{1,5}(?:[ ]?/[ ]?|[ .-])\d(?:[ .-]?\d){4,11}
      | \d{2,12}(?:[ .-]\d{2,12}){0,4})(?!\w|\.\d)))""", re.X | re.A)
IBAN = re.compile(r"(?<!\w)[A-Z]{2}\d\d(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?!\w)")
CAPITALISED = r"(?:[^\W\d_a-zà-ÿа-яα-ωά-ώ]['’])?[^\W\d_a-zà-ÿа-яα-ωά-ώ][^\W\d_]+(?:-[^\W\d_a-zà-ÿа-яα-ωά-ώ][^\W\d_]+)*"
INITIAL = r"[^\W\d_a-zà-ÿа-яα-ωά-ώ]\."
TITLED = re.compile(rf"(?<!\w)(?:{TITLES})\.? +{CAPITALISED}(?: {CAPITALISED})?(?!\w)")
CAPITALISED_RUN = re.compile(rf"(?<!\w){CAPITALISED}(?: {INITIAL})*(?: {CAPITALISED})+(?!\w)")
# What announces a name; after the second kind often stands something else, so there a name has two words or more.
CUED = re.compile(rf"""(?<!\w)(?:
    (?:(?:[Ff]ull|[Ff]irst|[Ll]ast)[ ])?[Nn]ame|[Ss]urname|Vorname|Nachname|Nom|Prénom|Nombre|Apellidos?|Nome|Cognome|Имя|Фамилия|ФИО
        )[ ]?:[ ]*(?P<name>{CAPITALISED}(?:[ ](?:{INITIAL}|{CAPITALISED})){{0,3}})(?!\w)
  | (?<!\w)(?:[Cc]ontact(?:[ ][Pp]erson)?|[Aa]uthor|Attn|Kontakt|Ansprechpartner(?:in)?|Autore?|Auteur|Contacto|Контакт|Автор
        )[ ]?:[ ]*(?P<person>{CAPITALISED}(?:[ ]{INITIAL})*(?:[ ]{CAPITALISED}){{1,3}})(?!\w)""", re.X)
DATE = re.compile(r"\d{4}-\d\d-\d\d(?!\d)|\d\d?[.-]\d\d?[.-]\d{4}(?!\d)", re.A)


def shuffled(value: int, size: int, key: str, back: bool = False) -> int:
    """A keyed permutation of 0..size-1 by a Feistel network, or its inverse; values past ``size`` are walked through."""
    half = max(1, (size - 1).bit_length() + 1 >> 1)
    mask, rounds = (1 << half) - 1, range(8)
    while True:
        left, right = value >> half, value & mask
        for i in reversed(rounds) if back else rounds:
            if back:
                left, right = right, left
            mixed = blake2b(b"%d %d %d" % (i, half, right), key=key.encode()[:64], digest_size=half // 8 + 1).digest()
            left ^= int.from_bytes(mixed, "big") & mask
            if not back:
                left, right = right, left
        value = left << half | right
        if value < size:
            return value


def another(value: int, size: int, key: str) -> int:
    """A keyed permutation of 0..size-1 that moves every value: one step on a keyed ring of them all."""
    return shuffled((shuffled(value, size, key, back=True) + 1) % size, size, key)


def reshaped(text: str, key: str, allowed: Callable[[str], bool] = lambda _: True) -> str:
    """Another text of the same shape: each digit and letter is exchanged within its alphabet, other signs stay.

    ``allowed`` must hold for ``text``; the result is the next text on the ring for which it holds."""
    alphabets = [ALPHABETS.get(c, c) for c in text]
    size = 1
    for alphabet in alphabets:
        size *= len(alphabet)
    while size > 1:
        value = 0
        for c, alphabet in zip(text, alphabets):
            value = value * len(alphabet) + alphabet.index(c)
        value, out = another(value, size, key), []
        for alphabet in reversed(alphabets):
            value, place = divmod(value, len(alphabet))
            out.append(alphabet[place])
        text = "".join(reversed(out))
        if allowed(text):
            break
    return text


def in_case_of(text: str, original: str) -> str:
    return "".join(c.upper() if o.isupper() else c for c, o in zip(text, original))


def check_digit_holds(digits: str) -> bool:
    """Luhn's rule for card numbers."""
    doubled = (int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits)))
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


def _name_part(word: str, key: str) -> str:
    plain = word.lower()
    if len(plain) != len(word):
        return reshaped(word, key)
    if names := NAME_LISTS.get(plain):
        new = names[another(names.index(plain), len(names), key)]
        return new.upper() if word.isupper() else new.capitalize()
    return in_case_of(reshaped(plain, key, lambda x: x not in NAME_LISTS), word)


@lru_cache(maxsize=100_000)
def surrogate(kind: str, text: str, key: str) -> str:
    """The replacement of one detected entity."""
    key = f"{kind} {key}"
    if kind == "ip":
        value = another(int.from_bytes(bytes(map(int, text.split("."))), "big"), 2 ** 32, key)
        return ".".join(map(str, value.to_bytes(4, "big")))
    if kind == "name":
        title = re.match(rf"(?:{TITLES})\.? +", text)
        start = title.end() if title else 0
        return text[:start] + re.sub(r"[^ -]+", lambda word: _name_part(word[0], key), text[start:])
    if kind == "email":  # the top-level domain stays
        body, dot, top = text.rpartition(".")
        return (in_case_of(reshaped(body.lower(), key), body) if len(body.lower()) == len(body) else reshaped(body, key)) + dot + top
    if kind == "iban":  # the country stays
        return text[:2] + in_case_of(reshaped(text[2:].lower(), key), text[2:])
    start = re.match(r"\+\d{1,3}(?=[ .(-])|", text).end()  # the country code stays
    digits = re.sub(r"\D", "", text[start:])
    right = check_digit_holds(digits)
    new = iter(reshaped(digits, key, (lambda x: check_digit_holds(x) == right) if kind == "card" else lambda _: True))
    return text[:start] + re.sub(r"\d", lambda _: next(new), text[start:])


def entities(text: str) -> list[tuple[int, int, str]]:
    """(start, end, kind) of the personal data in a text, in order and without overlaps."""
    found = [(*m.span(), "email") for m in EMAIL.finditer(text)] if "@" in text else []
    found += [(*m.span(), "iban") for m in IBAN.finditer(text)]
    for m in DIGITS.finditer(text):
        n = sum(c.isdigit() for c in m[0])
        # With a country or area code in front seven digits make a number, after a leading 0 nine, else ten.
        if m.lastgroup != "phone" or n >= 7 and m[0][0] in "+(" or (
                10 - (m[0][0] == "0") <= n <= 15 and not m[0].isdigit() and not DATE.match(m[0])):
            found.append((*m.span(), m.lastgroup))
    found += [(*m.span(), "name") for m in TITLED.finditer(text)]
    found += [(*m.span(m.lastgroup), "name") for m in CUED.finditer(text)] if ":" in text else []
    for m in CAPITALISED_RUN.finditer(text):  # common first names and initials with the word after them
        start, first = m.start(), None
        for word in m[0].split(" "):
            end = start + len(word)
            if word.partition("-")[0].lower() in NAME_LISTS or first is not None and word.endswith("."):
                first = start if first is None else first
                if end == m.end() and first < start:
                    found.append((first, end, "name"))
            elif first is not None:
                found.append((first, end, "name"))
                first = None
            start = end + 1
    kept, end = [], 0
    for a, b, kind in sorted(found, key=lambda x: (x[0], KINDS.index(x[2]))):
        if a >= end:
            kept.append((a, b, kind))
            end = b
    return kept


def replace_personal_data(documents: DataFrame, key: str, count: str = "entities") -> DataFrame:
    """``documents`` with surrogates in ``text``, and in column ``count`` how many entities of each kind were replaced.

    Whole texts are read.  A null text stays null and an empty one empty, with no entities.  Keep ``key`` secret:
    who has it can undo the replacement.  A column named ``count`` is replaced.
    """
    kinds = ", ".join(f"{k}: int" for k in KINDS)

    @F.pandas_udf(f"struct<text: string, {kinds}>")
    def replaced(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for text in texts.astype(object).where(texts.notna(), None):
            parts, done, counts = [], 0, dict.fromkeys(KINDS, 0)
            for start, end, kind in entities(text or ""):
                parts += [text[done:start], surrogate(kind, text[start:end], key)]
                counts[kind] += 1
                done = end
            rows.append((text if not parts else "".join([*parts, text[done:]]), *counts.values()))
        return pd.DataFrame(rows, columns=["text", *KINDS])

    made = free_name(documents, "replaced")
    return (documents.withColumn(made, replaced(F.col("text").cast("string"))).withColumn("text", F.col(f"{made}.text"))
            .withColumn(count, F.struct(*(F.col(f"{made}.{k}") for k in KINDS))).drop(made))


def session_key(spark: SparkSession) -> str:
    """The key in the session's ``KEY_SETTING``; without one a new random key, so surrogates agree within a run only."""
    return spark.conf.get(KEY_SETTING, None) or token_hex(32)


def run_surrogates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document with its personal data replaced, and the number of entities of each kind."""
    documents = read_table(spark, base_dir, "documents").select("doc_id", "text")
    return replace_personal_data(documents, session_key(spark)).select("doc_id", "text", *(F.col(f"entities.{k}").alias(f"n_{k}") for k in KINDS))
