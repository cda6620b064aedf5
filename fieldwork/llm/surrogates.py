"""Personal data replaced by keyed surrogates of the same kind and form.

Mail addresses, phone, card, account and identity numbers, network addresses,
secrets and names after a title are found by pattern. The words of such a name
are then replaced wherever else the same document has them, with or without a
title. Each character is replaced by another of
its alphabet - digit by digit, vowel by vowel, Cyrillic by Cyrillic - moved by
an amount that the key and the characters before it decide. The same entity
therefore always gets the same surrogate, in every document, and two different
ones never share a surrogate: where they first differ, both move by the same
amount. Common given names turn into others of the same gender.

``collisions`` checks this on any table of documents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldwork.llm.batches import free_name

# Common given names by gender, as the surrogates of one another.
FEMALE_NAMES = ["Alice", "Anna", "Clara", "Emily", "Emma", "Helen", "Julia", "Laura", "Maria", "Olivia", "Sarah", "Sophie"]
MALE_NAMES = ["Adam", "Daniel", "David", "George", "Henry", "James", "John", "Michael", "Paul", "Peter", "Robert", "Thomas"]
TITLES = ["Mr", "Mrs", "Ms", "Miss", "Dr", "Prof", "Herr", "Frau", "Madame", "Monsieur", "Señor", "Señora", "г-н", "г-жа"]

ALPHABETS = ["0123456789", "aeiou", "bcdfghjklmnpqrstvwxyz", "AEIOU", "BCDFGHJKLMNPQRSTVWXYZ",
             "áéíóúàèìòùâêîôûäëïöü", "αβγδεζηθικλμνξοπρστυφχψω", "ΑΒΓΔΕΖΗΘΙΚΛΜΝΞΟΠΡΣΤΥΦΧΨΩ",
             "абвгдежзийклмнопрстуфхцчшщъыьэюя", "АБВГДЕЖЗИЙКЛМНОПРСТУФХЦЧШЩЪЫЬЭЮЯ"]
HEX = ["0123456789abcdef", "ABCDEFGHIJKLMNOPQRSTUVWXYZ"]

MAIL = r"(?<![\w.%+-])[\w%+-]+(?:\.[\w%+-]+)*@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+"
ADDRESS = r"(?<![\d.])(?:\d{1,3}\.){3}\d{1,3}(?![\d]|\.\d)"
PHONE = r"(?<![\w+])\+\d{1,3}[ .-]?(?:\(\d{1,4}\)[ .-]?)?\d{2,4}(?:[ .-]?\d{2,4}){1,4}(?!\d)|(?<![\w(])\(\d{3}\) ?\d{3}-\d{4}(?!\d)"
NATIONAL = (r"(?<![\w.+-])(?<!\d )(?:(?:1[ .-])?\d{3}[ .-]\d{3}[ .-]\d{4}|0\d(?:[ .-]\d{2}){4}"
            r"|(?=\d(?:[ /-]?\d){8,11}(?!\d))0\d{2,4}[ /-]\d{3,8}(?:[ -]\d{3,4})?)(?![\w-]|[. ]\d)")
IDENTITY = r"(?<![\w.+-])\d{3}-\d{2}-\d{4}(?![\w-]|\.\d)"
ACCOUNT = (r"(?<!\w)[A-Z]{2}\d{2}(?:[A-Z0-9]{11,30}"
           r"| [A-Z0-9]{4}(?: (?=[A-Z]{0,3}\d)[A-Z0-9]{4}){1,6}(?: (?=[A-Z]{0,2}\d)[A-Z0-9]{1,3})?)(?!\w)")
CARD = r"(?<![\w.])\d{4}(?:[ -]?\d{4}){2}[ -]?\d{1,7}(?![\w])"
SECRET = r"(?<!\w)AKIA[0-9A-Z]{16}(?!\w)|(?<=(?:token|secret|api_key|apikey|password|passwd)[ ]{0,2}[=:][ ]{0,2}[\"']?)[\w+/.-]{6,}"
NAME = rf"(?<=(?<!\w)(?:{'|'.join(TITLES)})\.? )\p{{Lu}}\p{{Ll}}+(?:[ -]\p{{Lu}}\p{{Ll}}+){{0,2}}"
ANY = "|".join([SECRET, MAIL, ADDRESS, PHONE, ACCOUNT, CARD, NATIONAL, IDENTITY, NAME])


def _pad(key: str, before: Column) -> Column:
    """A number that only the key and the text before a character decide."""
    return F.conv(F.substring(F.sha2(F.concat(F.lit(key + "|"), before), 256), 1, 12), 16, 10).cast("long")


def _moved(text: Column, key: str, alphabets: list[str], fixed: Column) -> Column:
    """Move every character after the first ``fixed`` ones within its alphabet.

    The first to be moved never stays, so no entity is its own surrogate.
    """
    def one(at: Column) -> Column:
        char, pad = F.substring(text, at, F.lit(1)), _pad(key, F.substring(text, F.lit(1), at - 1))
        out = char
        for letters in alphabets:
            place = F.instr(F.lit(letters), char)
            by = F.when(at == fixed + 1, pad % (len(letters) - 1) + 1).otherwise(pad % len(letters))
            out = F.when(place > 0, F.substring(F.lit(letters), ((place - 1 + by) % len(letters) + 1).cast("int"), F.lit(1))).otherwise(out)
        return F.when(at <= fixed, char).otherwise(out)

    return F.array_join(F.transform(F.sequence(F.lit(1), F.length(text)), one), "")


def _octets(text: Column, key: str) -> Column:
    """A network address with every number moved within 0 to 255."""
    parts = F.split(text, r"\.")
    return F.array_join(F.transform(parts, lambda part, i: (
        (part.cast("long") + _pad(key, F.array_join(F.slice(parts, 1, i), ".")) % 255 + F.when(i == 0, 1).otherwise(0)) % 256).cast("string")), ".")


def _name(text: Column, key: str) -> Column:
    """Given names of the lists change within their gender, others by letter."""
    def word(part: Column, i: Column) -> Column:
        out = _moved(part, key, ALPHABETS, F.lit(0))
        for names in (FEMALE_NAMES, MALE_NAMES):
            known = F.array(*[F.lit(n) for n in names])
            place = F.array_position(known, part)
            by = _pad(key, F.lit("given names")) % (len(names) - 1) + 1
            out = F.when(place > 0, F.element_at(known, ((place - 1 + by) % len(names) + 1).cast("int"))).otherwise(out)
        return out

    return F.array_join(F.transform(F.split(text, " "), word), " ")


def surrogate(entity: Column, key: str) -> Column:
    """The surrogate of one found entity.

    A mail address keeps its top-level domain, a phone or account number its country
    code, an access key its leading letters.
    """
    top = F.concat(F.lit("."), F.substring_index(entity, ".", -1))
    mail = F.concat(_moved(F.substring(entity, F.lit(1), F.length(entity) - F.length(top)), key, ALPHABETS, F.lit(0)), top)
    country = F.length(F.regexp_extract(entity, r"^(\+\d{1,3})?", 0))
    return (F.when(entity.rlike(rf"^(?:{MAIL})$"), mail)
            .when(entity.rlike(rf"^(?:{ADDRESS})$"), _octets(entity, key))
            .when(entity.rlike(r"^[+(\d][\d ().-]*$"), _moved(entity, key, ALPHABETS, country))
            .when(entity.rlike(r"^AKIA[0-9A-Z]{16}$"), _moved(entity, key, ALPHABETS, F.lit(4)))
            .when(entity.rlike(rf"^(?:{ACCOUNT})$"), _moved(entity, key, ALPHABETS, F.lit(2)))
            .when(entity.rlike(r"^\p{Lu}\p{Ll}+(?:[ -]\p{Lu}\p{Ll}+){0,2}$"), _name(entity, key))
            .when(entity.rlike(r"^[0-9a-f]+$"), _moved(entity, key, HEX, F.lit(0)))
            .otherwise(_moved(entity, key, ALPHABETS, F.lit(0))))


def _titled(text: Column) -> Column:
    out = F.lit(False)
    for title in TITLES:
        if not any(title.startswith(other) for other in TITLES if other != title):
            out = out | text.contains(title)
    return out


def pattern(text: Column) -> Column:
    """What to look for in a text: the general patterns, and every word of the
    names that follow a title in it. Null where no name does."""
    names = F.regexp_extract_all(text, F.lit(NAME), F.lit(0))
    words = F.array_except(F.flatten(F.transform(names, lambda n: F.split(n, " "))), F.array(*[F.lit(t) for t in TITLES]))
    word = F.concat(F.lit("(?:"), F.array_join(words, "|"), F.lit(")"))
    again = F.concat(F.lit(ANY + r"|(?<![\p{L}\p{N}_])"), word, F.lit("(?: "), word, F.lit(r"){0,2}(?![\p{L}\p{N}_])"))
    return F.when(_titled(text), F.when(F.size(words) > 0, again))


def entities(text: Column, named: Column | None = None) -> Column:
    """All found entities of a text, in order; none for a null text.

    ``named`` is the text's ``pattern`` where that is at hand.
    """
    wanted = F.coalesce(pattern(text) if named is None else named, F.lit(ANY))
    return F.coalesce(F.regexp_extract_all(text, wanted, F.lit(0)), F.array().cast("array<string>"))


def _promising(text: Column) -> Column:
    """Whether a text holds a character or a title that every entity needs."""
    return text.rlike("[0-9@=:]") | _titled(text)


def replace_personal_data(docs: DataFrame, key: str, text_col: str = "text", count_col: str | None = None) -> DataFrame:
    """Replace every entity in the whole text; all other columns stay.

    ``count_col`` optionally adds how many were replaced. Null texts stay null.
    """
    pattern_col = free_name(docs, "pattern")
    source, named = F.col(text_col), F.col(pattern_col)
    between = F.split(source, F.coalesce(named, F.lit(ANY)), -1)
    made = F.transform(entities(source, named), lambda e: surrogate(e, key))
    text = F.array_join(F.transform(F.arrays_zip(between.alias("kept"), made.alias("made")),
                                    lambda p: F.concat(p["kept"], F.coalesce(p["made"], F.lit("")))), "")
    found, out = _promising(source), docs.withColumn(pattern_col, pattern(source))
    if count_col:
        out = out.withColumn(count_col, F.when(found, F.size(entities(source, named))).otherwise(0))
    return out.withColumn(text_col, F.when(found, text).otherwise(source)).drop(pattern_col)


def collisions(docs: DataFrame, key: str, text_col: str = "text") -> DataFrame:
    """Surrogates that stand for more than one entity; empty when all is well."""
    found = docs.select(F.explode(F.array_distinct(entities(F.col(text_col)))).alias("entity")).distinct()
    return (found.groupBy(surrogate(F.col("entity"), key).alias("surrogate"))
            .agg(F.count("*").alias("entities")).filter(F.col("entities") > 1))
