"""Replacing personal data and secrets in texts by keyed surrogates.

Every entity gets a replacement of its own kind and shape: digits stay digits,
vowels vowels, letters keep their script and case, addresses stay valid.  Names
keep their title and the last letter of each word, which carry the gender in
many languages.  The same entity has the same surrogate in every document.

A name is found by its title.  Its words are replaced one by one, also where the
same text has them again without a title, so all mentions of a person still agree.

Surrogates come from a keyed permutation: one half of an entity shifts the
characters of the other and the other way round, which can be undone step by
step.  Two entities therefore never share a surrogate; ``shared_surrogates``
checks this on data.  The first letter or digit of an entity always changes.

Replacing is a SQL expression on the text column; only the check shuffles, distinct entities.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

TITLES = "Mr|Mrs|Ms|Miss|Dr|Prof|Herr|Frau|Monsieur|Madame|Mme|Señor|Señora|Sr|Sra|Don|Doña"
EMAIL = r"(?<![\w.%+-])[\w.%+-]++@(?:[\w-]++\.)+\p{L}{2,}"
ADDRESS = r"(?<![\d.])(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?!\.?\d)"
PHONE = (r"\+\d{1,3}[ .-]?\(?\d{1,4}\)?(?:(?:[ .-]?\d(?=[ .-]\d))*[ .-]?\d{2,4}){2,4}(?!\d)"
         r"|(?<![\d-])\(?\d{3}\)?[ .-]\d{3}[ .-]\d{4}(?![\d-])")
NUMBER = r"(?<![\w.])\d{4}(?:[ -]?\d{4}){2}[ -]?\d{1,7}(?!\w)|(?<![\d-])\d{3}-\d{2}-\d{4}(?![\d-])"
ACCOUNT = r"\b[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[A-Z0-9]{1,3})?\b"
SECRET = r"\b(?:AKIA|akia)[A-Za-z0-9]{16}\b|(?i:\bpassword ?[=:] ?)[^\s\"'!,;]{6,}|\b(?=\p{Alpha}*\d)[0-9a-fA-F]{32,64}\b"
NAME = rf"\b(?:{TITLES})\.? \p{{Lu}}\p{{Ll}}+(?:[ -]\p{{Lu}}\p{{Ll}}+){{0,2}}"
ENTITY = "|".join((EMAIL, ADDRESS, PHONE, NUMBER, SECRET, ACCOUNT, NAME))
#: A cheap sign that a text may hold an entity; every text with an entity of any kind must show it.
SIGN = (rf"\d{{3}}|\d\.\d|@|\+\d|\b[A-Z]{{2}}\d{{2}}|\b[0-9a-fA-F]{{32}}|(?i:password|akia)"
        rf"|\b(?:{TITLES})\.? \p{{Lu}}")
#: Beginnings and ends of entities that stay as they are.
KEPT_START = rf"^(?:\+\d{{1,3}}(?=[ .(-])|AKIA|akia|(?i:password ?[=:] ?)|(?:{TITLES})\.? )"
KEPT_END = r"(?:\.example)?\.\p{L}{2,}$"
HEXADECIMAL = ("0123456789", "abcdef", "ABCDEF")
LETTERS = ("0123456789", "aeiou", "bcdfghjklmnpqrstvwxyz", "AEIOU", "BCDFGHJKLMNPQRSTVWXYZ",
           "àáâãäåèéêëìíîïòóôõöøùúûüýąęěėīőűůū", "ÀÁÂÃÄÅÈÉÊËÌÍÎÏÒÓÔÕÖØÙÚÛÜÝĄĘĚĖĪŐŰŮŪ",
           "çñćčďđğłńňřśšşťźżž", "ÇÑĆČĎĐĞŁŃŇŘŚŠŞŤŹŻŽ",
           "аеиоуыэюя", "бвгджзйклмнпрстфхцчшщ", "АЕИОУЫЭЮЯ", "БВГДЖЗЙКЛМНПРСТФХЦЧШЩ",
           "αεηιουω", "βγδζθκλμνξπρστφχψ", "ΑΕΗΙΟΥΩ", "ΒΓΔΖΘΚΛΜΝΞΠΡΣΤΦΧΨ")


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however often ``body`` names it."""
    return F.transform(F.array(value), body)[0]


def _shift(text: Column, by: Column, alphabets: tuple[str, ...], first: int = 0, keep_last: Column | None = None) -> Column:
    """``text`` with every character moved on in its alphabet, as far as ``by`` and its place say.

    The character at place ``first`` always moves, the last one never if ``keep_last``.
    """
    letters = F.lit("".join(alphabets))
    begins = F.lit([sum(map(len, alphabets[:i])) for i, alphabet in enumerate(alphabets) for _ in alphabet])
    sizes = F.lit([len(alphabet) for alphabet in alphabets for _ in alphabet])

    def moved(place: Column) -> Column:
        letter = F.substring(text, place, F.lit(1))
        stays = F.lit(False) if keep_last is None else keep_last & (place == F.length(text))

        def new(at: Column) -> Column:
            begin, size, far = F.element_at(begins, at), F.element_at(sizes, at), F.xxhash64(by, place)
            far = F.when(place == first, 1 + F.pmod(far, size - 1)).otherwise(far)
            return F.when((at == 0) | stays, letter).otherwise(
                F.substring(letters, begin + F.pmod(at - 1 - begin + far, size).cast("int") + 1, F.lit(1)))

        return _let(F.instr(letters, letter), new)

    places = F.sequence(F.lit(1), F.length(text))
    return F.when(F.length(text) == 0, text).otherwise(F.array_join(F.transform(places, moved), ""))


def _permute(text: Column, key: Column, alphabets: tuple[str, ...], keep_last: Column | None = None) -> Column:
    """A keyed permutation of all texts of one shape that leaves none as it is: each half shifts the other."""
    half = F.floor(F.length(text) / 2).cast("int")

    def by(side: str, other: Column) -> Column:
        return F.sha2(F.concat_ws("|", key, F.lit(side), F.length(text), other), 256)

    def shift_left(left: Column, right: Column) -> Column:
        return F.concat(_let(by("left", right), lambda amount: _shift(left, amount, alphabets, first=1)), right)

    def shift_right(left: Column, right: Column) -> Column:
        new = _let(by("right", left), lambda amount: _shift(right, amount, alphabets, keep_last=keep_last))
        return _let(new, lambda right: shift_left(left, right))

    return _let(F.substring(text, F.lit(1), half), lambda left: _let(
        F.substring(text, half + 1, F.length(text)), lambda right: shift_right(left, right)))


def _permute_address(address: Column, key: Column) -> Column:
    """A keyed permutation of IPv4 addresses: the first two bytes shift the last two, and these the first."""
    part = F.split(address, r"\.")
    high, low = (part[i].cast("int") * 256 + part[i + 1].cast("int") for i in (0, 2))

    def joined(low: Column) -> Column:
        return _let(F.pmod(high + F.xxhash64(key, low), F.lit(65536)), lambda high: F.concat_ws(
            ".", *(x.cast("string") for pair in (high, low) for x in (F.floor(pair / 256), pair % 256))))

    return _let(F.pmod(low + F.xxhash64(key, high), F.lit(65536)), joined)


def surrogate(entity: Column, key: str) -> Column:
    """The replacement of one entity."""
    secret = F.lit(hashlib.sha256(key.encode()).hexdigest())

    def other(start: Column) -> Column:
        end = F.when(entity.contains("@"), F.regexp_extract(entity, KEPT_END, 0)).otherwise("")
        middle = F.substring(entity, F.length(start) + 1, F.length(entity) - F.length(start) - F.length(end))
        named = start.rlike(rf"^(?:{TITLES})\.? $") | entity.rlike(r"^\p{Lu}\p{Ll}+$")
        parts = F.when(named, F.split(middle, "(?<=[ -])|(?=[ -])")).otherwise(F.array(middle))
        return F.concat(start, F.array_join(F.transform(parts, lambda part: _permute(part, secret, LETTERS, named)), ""), end)

    return (F.when(entity.rlike(rf"^(?:{ADDRESS})$"), _permute_address(entity, secret))
            .when(entity.rlike("^[0-9a-fA-F]{32,64}$"), _permute(entity, secret, HEXADECIMAL))
            .otherwise(_let(F.regexp_extract(entity, KEPT_START, 0), other)))


def entity_pattern(text: Column) -> Column:
    """What to look for in one text: entities of all kinds, and the words of its names wherever they stand."""
    names = F.transform(F.regexp_extract_all(text, F.lit(NAME), F.lit(0)),
                        lambda name: F.split(F.regexp_replace(name, rf"^(?:{TITLES})\.? ", ""), "[ -]"))
    words = F.array_join(F.array_distinct(F.flatten(names)), "|")
    again = F.concat(F.lit(ENTITY + r"|(?<!\p{L})(?=\p{Lu})(?:"), words, F.lit(r")(?!\p{L})"))
    return F.when(text.rlike(NAME), again).otherwise(F.lit(ENTITY))


def find_entities(docs: DataFrame, column: str, into: str) -> DataFrame:
    """``docs`` with the ``pattern`` and the entities ``found`` of each text, both null where there are none, as ``into``."""
    text = F.col(f"`{column}`")
    searched = docs.withColumn(into, F.when(text.rlike(SIGN), entity_pattern(text)))
    return searched.withColumn(into, F.struct(
        F.col(into).alias("pattern"), F.regexp_extract_all(text, F.col(into), F.lit(0)).alias("found")))


def replace_entities(docs: DataFrame, key: str, column: str = "text") -> DataFrame:
    """``docs`` with surrogates in ``column`` and the number of replaced entities as ``n_replaced``.

    All other columns stay, but for an earlier ``n_replaced``.  Texts without
    an entity are unchanged; a null text stays null with 0 replacements.
    """
    text, entities = F.col(f"`{column}`"), F.col("n_replaced.found")
    between = F.split(text, F.col("n_replaced.pattern"), -1)
    replaced = F.zip_with(between, F.transform(entities, lambda entity: surrogate(entity, key)),
                          lambda before, new: F.concat(before, F.coalesce(new, F.lit(""))))
    return (find_entities(docs, column, "n_replaced")
            .withColumn(column, F.when(F.size(entities) > 0, F.array_join(replaced, "")).otherwise(text))
            .withColumn("n_replaced", F.coalesce(F.array_size(entities), F.lit(0)).cast("long")))


def shared_surrogates(docs: DataFrame, key: str) -> DataFrame:
    """Surrogates that stand for more than one entity of ``docs``, with these ``entities``; expected to be empty."""
    entities = find_entities(docs.select("text"), "text", "found").select(F.explode("found.found").alias("entity")).distinct()
    return (entities.groupBy(surrogate(F.col("entity"), key).alias("surrogate"))
            .agg(F.collect_set("entity").alias("entities")).where(F.size("entities") > 1))


def documents_with_surrogates(spark: SparkSession, tables: str) -> DataFrame:
    """All documents with personal data and secrets replaced, after a check that no two entities share a surrogate."""
    docs = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text")
    if not shared_surrogates(docs, "documents").isEmpty():
        raise ValueError("different entities would get the same surrogate")
    return replace_entities(docs, key="documents")
