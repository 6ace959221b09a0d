"""Surrogates for personal data: detected entities are replaced by keyed look-alikes.

Everything is built from SQL functions. One pattern finds the entities, the text is
split around them, and each is replaced by a function of a key and of the entity's
canonical form, so one entity has the same surrogate in every document, however it
was typed. Card numbers, phone numbers and network addresses go through a keyed
permutation of all numbers of their length: different entities can't meet. Mail
addresses, secrets and names get long keyed names; ``surrogate_collisions`` lists
different entities that share a surrogate all the same.

Surrogates keep type and format: digits stay digits within the same punctuation,
secrets keep length and case, names keep their title, the gender it tells, their
script and the number of words.

Edge cases: null and empty texts stay as they are; an entity found twice is replaced
twice; other columns of the documents are never touched; texts are searched whole, in time
that grows with their length.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Possessive repeats need no stack, and a match only starts where a run of such characters does: long runs take linear time.
EMAIL = (r"(?<![\p{L}\p{N}_%+-])(?<![\p{L}\p{N}_%+-]\.)[\p{L}\p{N}_%+-]++(?:\.[\p{L}\p{N}_%+-]++)*+"
         r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
SECRET = r"\b(?:AKIA[0-9A-Z]{16}|(?=[0-9a-fA-F]*[0-9])(?:[0-9a-f]{32,64}|[0-9A-F]{32,64}))\b"
ADDRESS = r"(?<![\d.])(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?![\d]|\.\d)"
PHONE = r"(?<![\w+])(?:\+\d{1,3}[ .-]?)?(?:\(\d{2,4}\)|\d{3})[ .-]?\d{3,4}[ .-]\d{3,4}(?!\w)"
CARD = r"(?<!\w)\d{4}[ -]?\d{4}[ -]?\d{4}[ -]?\d{1,7}(?!\w)"
FEMALE_TITLES = ("Mrs", "Ms", "Miss", "Frau", "Mme", "Madame", "Sra", "Señora", "Госпожа")
MALE_TITLES = ("Mr", "Herr", "M", "Monsieur", "Sr", "Señor", "Господин")
NAME = rf"\b(?:{'|'.join(FEMALE_TITLES + MALE_TITLES)})\.? \p{{Lu}}\p{{Ll}}+(?:[ -]\p{{Lu}}\p{{Ll}}+)?"
KINDS = (("email", EMAIL), ("secret", SECRET), ("address", ADDRESS), ("card", CARD), ("phone", PHONE), ("name", NAME))
ENTITY = "|".join(f"(?:{pattern})" for _, pattern in KINDS)

FEMALE_NAMES = {"latin": ("Anna", "Clara", "Emma", "Julia", "Laura", "Maria", "Nora", "Sofia"),
                "cyrillic": ("Анна", "Вера", "Ирина", "Мария", "Нина", "Ольга", "Полина", "Юлия")}
MALE_NAMES = {"latin": ("Adam", "David", "Felix", "Jonas", "Lucas", "Martin", "Paul", "Simon"),
              "cyrillic": ("Антон", "Борис", "Иван", "Лев", "Максим", "Олег", "Павел", "Юрий")}
SYLLABLES = {"latin": "ba be bo da de do ka ko la le lo ma na ra sa ta".split(),
             "cyrillic": "ба бе бо да де до ка ко ла ле ло ма на ра са та".split()}


def _quoted(text: str) -> str:
    """``text`` as an SQL string."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _number(key: str, *parts: str) -> str:
    """SQL for a keyed pseudo-random number below 2**52."""
    return f"cast(conv(substr(sha2(concat_ws('|', {key}, {', '.join(parts)}), 256), 1, 13), 16, 10) as decimal(38, 0))"


def _permuted(key: str, digits: str) -> str:
    """SQL for a keyed one-to-one map of digit strings of one length: eight rounds that add a hash of one half to the other."""
    left, right = f"substr({digits}, 1, length({digits}) div 2)", f"substr({digits}, length({digits}) div 2 + 1)"
    add = lambda half, other: (
        f"lpad(cast(pmod(cast({half} as decimal(38, 0)) + {_number(key, 'cast(i as string)', other)}, "
        f"cast(rpad('1', length({half}) + 1, '0') as decimal(38, 0))) as string), length({half}), '0')")
    return (f"aggregate(sequence(1, 8), named_struct('a', {left}, 'b', {right}), (s, i) -> if(i % 2 = 0, "
            f"named_struct('a', {add('s.a', 's.b')}, 'b', s.b), named_struct('a', s.a, 'b', {add('s.b', 's.a')})), "
            "s -> concat(s.a, s.b))")


def _digits_in_place(text: str, digits: str) -> str:
    """SQL for ``text`` with its digits replaced, one by one, by ``digits``."""
    return (f"array_join(transform(sequence(1, length({text})), i -> if(substr({text}, i, 1) rlike '[0-9]', "
            f"substr({digits}, length(regexp_replace(substr({text}, 1, i), '[^0-9]', '')), 1), substr({text}, i, 1))), '')")


def _address(key: str, e: str) -> str:
    """SQL for another network address: a permutation of all 32-bit numbers."""
    octet = lambda k: f"cast(split({e}, '[.]')[{k}] as int)"
    mixed = lambda other: f"cast({_number(key, 'cast(i as string)', f'cast({other} as string)')} % 65536 as int)"
    halves = (f"aggregate(sequence(1, 4), named_struct('a', {octet(0)} * 256 + {octet(1)}, 'b', {octet(2)} * 256 + {octet(3)}), "
              f"(s, i) -> named_struct('a', s.b, 'b', s.a ^ {mixed('s.b')}), s -> array(s.a div 256, s.a % 256, s.b div 256, s.b % 256))")
    return f"array_join(transform({halves}, x -> cast(x as string)), '.')"


def _name(key: str, e: str) -> str:
    """SQL for a name with the same title, gender, script and number of words."""
    quoted = lambda names: "array(" + ", ".join(f"'{n}'" for n in names) + ")"
    script = lambda table: f"if({e} rlike '\\\\p{{IsCyrillic}}+$', {quoted(table['cyrillic'])}, {quoted(table['latin'])})"
    bare = f"regexp_replace({e}, '^\\\\S+ ', '')"
    code = f"substr(sha2(concat({key}, 'name', lower({bare})), 256), 1, 12)"
    family = f"initcap(array_join(transform(split({code}, ''), h -> {script(SYLLABLES)}[cast(conv(h, 16, 10) as int)]), ''))"
    female = f"{e} rlike '^({'|'.join(FEMALE_TITLES)})[. ]'"
    given = f"if({female}, {script(FEMALE_NAMES)}, {script(MALE_NAMES)})[cast({_number(key, bare)} % 8 as int)]"
    words = f"if({bare} rlike '[ -]', concat({given}, regexp_extract({bare}, '[ -]', 0), {family}), {family})"
    return f"concat(regexp_extract({e}, '^\\\\S+ ', 0), {words})"


def kind_of(e: str) -> str:
    """SQL for the kind of an entity."""
    cases = " ".join(f"when {e} rlike {_quoted(f'^(?:{pattern})$')} then '{kind}'" for kind, pattern in KINDS)
    return f"case {cases} end"


def surrogate(key: str, e: str) -> str:
    """SQL for the surrogate of the entity ``e`` under the SQL string ``key``."""
    digits = f"regexp_replace({e}, '[^0-9]', '')"
    secret = f"substr(sha2(concat({key}, lower({e})), 256), 1, length({e}))"
    return (f"case {kind_of(e)} "
            f"when 'email' then concat('user.', substr(sha2(concat({key}, lower({e})), 256), 1, 20), '@example.net') "
            f"when 'secret' then if({e} rlike '[a-z]', {secret}, upper({secret})) "
            f"when 'address' then {_address(key, e)} "
            f"when 'name' then {_name(key, e)} "
            f"else {_digits_in_place(e, _permuted(key, digits))} end")


def _entities(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(ENTITY), F.lit(0))


def replace_private(docs: DataFrame, key: str) -> DataFrame:
    """``docs`` with every entity in ``text`` replaced by its surrogate; all other columns stay."""
    own = _quoted(key)
    names = {c: "text" if c == "text" else f"column_{i}" for i, c in enumerate(docs.columns)}
    plain = docs.select(*(F.col(f"`{c}`").alias(n) for c, n in names.items()))
    found = plain.withColumn("entities", _entities(F.col("text"))).withColumn(
        "gaps", F.when(F.size("entities") > 0, F.split("text", ENTITY, -1)))
    new = F.expr(f"array_join(zip_with(gaps, transform(entities, e -> {surrogate(own, 'e')}), "
                 "(gap, new) -> concat(gap, coalesce(new, ''))), '')")
    return found.withColumn("text", F.when(F.size("entities") > 0, new).otherwise(F.col("text"))).select(
        *(F.col(n).alias(c) for c, n in names.items()))


def surrogate_collisions(docs: DataFrame, key: str) -> DataFrame:
    """Surrogates that stand for more than one entity, with how many; normally none."""
    own = _quoted(key)
    entities = docs.select(F.explode(_entities(F.col("text"))).alias("e")).distinct()
    return entities.select(F.lower("e").alias("e"), F.lower(F.expr(surrogate(own, "e"))).alias("surrogate")).distinct() \
        .groupBy("surrogate").agg(F.count("*").alias("entities")).where("entities > 1")
