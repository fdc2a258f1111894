"""Generate keyed, collision-free surrogates for entities, using built-in Spark functions only.

An entity is a ``kind`` and a lower-case ``value``. Its surrogate is derived from a keyed hash of
both, so it is the same wherever the entity occurs and cannot be recomputed without the secret. A
candidate that collides with a real value or another entity's surrogate is rejected and regenerated.
If a format has too few possible values for all entities, later attempts generate longer ones.
"""

import hashlib
from collections import Counter
from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    aggregate,
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    explode,
    first,
    floor,
    get,
    greatest,
    lead,
    length,
    lit,
    lpad,
    map_from_arrays,
    pmod,
    repeat,
    reverse,
    row_number,
    sequence,
    sha2,
    split,
    substr,
    transform,
    translate,
    when,
    xxhash64,
)

from dueboard.llm.entities import FEMALE, MALE, GivenNames
from dueboard.llm.frames import MaterializeFn

GIVEN_NAME, OTHER_NAME = "given_name", "name"

_MAX_FORMAT_PRESERVING_ATTEMPTS = 8

# For each script: a pattern for its letters, then consonants, vowels, final consonants, and the
# endings of female and male given names. The last entry is the fallback for all other letters.
_SCRIPTS = (
    (r"\p{IsCyrillic}", "бвгдзклмнпрст", "аеиоу", "длмрт", "а", "ан"),
    (r"\p{IsGreek}", "βγδζθκλμνπρτφχ", "αεηιο", "δλμρτ", "α", "ας"),
    (r"\p{L}", "bcdfghjklmnprstvwz", "aeiou", "dlmrt", "a", "o"),
)


def assign_surrogates(
    entities: DataFrame,
    secret: str,
    given_names: GivenNames,
    materialize_temp: MaterializeFn,
) -> DataFrame:
    """Assign a unique ``surrogate`` to each materialized entity (``kind``, ``value``, ``gender``)."""
    key = hashlib.sha256(secret.encode()).hexdigest()
    name_mapping = _build_given_name_mapping(entities.sparkSession, key, given_names)
    real_values = entities.select(col("value").alias("surrogate"))
    assigned = [name_mapping]
    pending = entities.filter(col("kind") != GIVEN_NAME).withColumn("attempt", lit(0))
    seed = _keyed_hash(key, "kind", "value", "attempt")
    candidate = _generate_surrogate()
    # Reserved values have a null kind, so they sort before any candidate that collides with them.
    collision_rank = row_number().over(
        Window.partitionBy("surrogate").orderBy("kind", "value")
    )
    while not pending.isEmpty():
        reserved = reduce(
            DataFrame.union,
            (part.select("surrogate") for part in assigned),
            real_values,
        )
        candidates = (
            pending.withColumn("seed", seed)
            .withColumn("surrogate", candidate)
            .drop("seed")
        )
        ranked = candidates.unionByName(reserved, allowMissingColumns=True).withColumn(
            "won", collision_rank == 1
        )
        checked_candidates = materialize_temp(ranked.filter(col("kind").isNotNull()))
        assigned.append(checked_candidates.filter("won").select(*name_mapping.columns))
        next_attempt = (col("attempt") + 1).alias("attempt")
        pending = checked_candidates.filter("NOT won").select(
            *entities.columns, next_attempt
        )
    return reduce(DataFrame.union, assigned)


def _keyed_hash(key: str, *columns: str) -> Column:
    inner_hash = sha2(concat_ws("\n", lit(key), *columns), 256)
    return sha2(concat(lit(key), inner_hash), 256)


def _build_given_name_mapping(
    spark: SparkSession, key: str, given_names: GivenNames
) -> DataFrame:
    """Map each known name to the next of its script and gender, cyclically in keyed-hash order."""
    pool_by_name = {
        name.lower(): n
        for n, names in enumerate(given_names.values())
        for name in names
    }
    pool_sizes = Counter(pool_by_name.values())
    if singletons := [
        name for name, pool in pool_by_name.items() if pool_sizes[pool] == 1
    ]:
        raise ValueError(
            f"No other name of their script and gender can stand in for {singletons}"
        )
    names = map_from_arrays(lit(list(pool_by_name)), lit(list(pool_by_name.values())))
    pool_window = Window.partitionBy("pool").orderBy(_keyed_hash(key, "value"))
    next_name = coalesce(
        lead("value").over(pool_window), first("value").over(pool_window)
    )
    return (
        spark.range(1, numPartitions=1)
        .select(explode(names).alias("value", "pool"))
        .select(lit(GIVEN_NAME).alias("kind"), "value", next_name.alias("surrogate"))
    )


def _generate_surrogate() -> Column:
    """Generate a surrogate from ``kind``, ``value``, ``gender``, ``attempt`` and ``seed``."""
    kind = col("kind")
    format_preserving = (
        when(kind == "ipv4", _generate_ip_address())
        .when(kind == "card", _generate_card_number())
        .when(kind == "iban", _generate_account_number())
        .otherwise(_scramble_characters(col("value")))
    )
    padding = repeat(lit("0"), col("attempt") - _MAX_FORMAT_PRESERVING_ATTEMPTS + 1)
    extra_digits = _map_characters(
        padding,
        lambda zero, index: _seeded_character(_replacement_alphabet(zero), -1 - index),
    )
    return when(kind == OTHER_NAME, _generate_name()).otherwise(
        concat(format_preserving, extra_digits)
    )


def _seeded_int(index: Column, upper_bound: Column) -> Column:
    return pmod(xxhash64("seed", index), upper_bound).cast("int")


def _seeded_character(alphabet: Column, index: Column) -> Column:
    return alphabet.substr(
        _seeded_int(index, greatest(length(alphabet), lit(1))) + 1, lit(1)
    )


def _map_characters(text: Column, func: Callable[[Column, Column], Column]) -> Column:
    return array_join(transform(split(text, ""), func), "")


def _by_script(text: Column, func: Callable[..., Column]) -> Column:
    return coalesce(
        *(when(text.rlike(pattern), func(*parts)) for pattern, *parts in _SCRIPTS)
    )


def _replacement_alphabet(character: Column) -> Column:
    """Return the characters that may replace ``character``. Punctuation maps to itself."""
    letters = _by_script(
        character, lambda consonants, vowels, *_: lit(consonants + vowels)
    )
    return coalesce(when(character.rlike(r"\p{N}"), "0123456789"), letters, character)


def _scramble_characters(value: Column) -> Column:
    """Replace digits with digits and letters with same-script letters; hex values stay hex."""

    def scramble_hex_digit(character: Column, index: Column) -> Column:
        return _seeded_character(
            when(character > "9", "abcdef").otherwise("0123456789"), index
        )

    return when(
        value.rlike("^[0-9a-f]+$"), _map_characters(value, scramble_hex_digit)
    ).otherwise(
        _map_characters(
            value,
            lambda character, index: _seeded_character(
                _replacement_alphabet(character), index
            ),
        )
    )


def _generate_ip_address() -> Column:
    """Generate an IPv4 address with the same octet widths, or three-digit octets on later attempts."""

    def generate_octet(original: Column, index: Column) -> Column:
        width = when(
            col("attempt") < _MAX_FORMAT_PRESERVING_ATTEMPTS // 2, length(original)
        ).otherwise(3)
        range_starts = lit([1, 10, 100])
        range_sizes = lit([9, 90, 155])
        return get(range_starts, width - 1) + _seeded_int(
            index, get(range_sizes, width - 1)
        )

    return array_join(
        transform(split("value", r"\."), generate_octet).cast("array<string>"), "."
    )


def _luhn_sum(digits: Column) -> Column:
    def weight_digit(digit: Column, index: Column) -> Column:
        doubled = translate(digit, "0123456789", "0246813579")
        return when(index % 2 == 1, doubled).otherwise(digit).try_cast("int")

    terms = transform(split(reverse(digits), ""), weight_digit)
    return aggregate(terms, lit(0), lambda total, term: total + term)


def _generate_card_number() -> Column:
    """Generate a card number with the same network digit, Luhn-valid exactly if the original is."""
    value = col("value")
    body = concat(
        value.substr(1, 1),
        _scramble_characters(value.substr(lit(2), length(value) - 2)),
    )
    check_digit = pmod(_luhn_sum(value) - _luhn_sum(concat(body, lit("0"))), lit(10))
    return concat(body, check_digit.cast("string"))


def _generate_account_number() -> Column:
    """Generate an IBAN with the same country code and valid check digits."""

    def update_mod97(acc: Column, character: Column) -> Column:
        number = conv(character, 36, 10).cast("int")
        return (acc * when(number > 9, 100).otherwise(10) + number) % 97

    country = col("value").substr(1, 2)
    account = _scramble_characters(substr("value", lit(5)))
    remainder = aggregate(
        split(concat(account, country, lit("00")), ""), lit(0), update_mod97
    )
    return concat(country, lpad((98 - remainder).cast("string"), 2, "0"), account)


def _generate_name() -> Column:
    """Generate a name from syllables in the same script, with a gendered ending if gender is known."""
    syllable_indices = sequence(lit(0), floor(col("attempt") / 2).cast("int") + 1)
    gender = col("gender")

    def build_name(
        consonants: str,
        vowels: str,
        final_consonants: str,
        female_ending: str,
        male_ending: str,
    ) -> Column:
        def build_syllable(index: Column) -> Column:
            return concat(
                _seeded_character(lit(consonants), 2 * index),
                _seeded_character(lit(vowels), 2 * index + 1),
            )

        ending = (
            when(gender == FEMALE, female_ending)
            .when(gender == MALE, male_ending)
            .otherwise("")
        )
        stem = array_join(transform(syllable_indices, build_syllable), "")
        return concat(stem, _seeded_character(lit(final_consonants), lit(-1)), ending)

    return _by_script(col("value"), build_name)
