"""Pseudonymise personally identifiable information (PII) with realistic surrogate values.

Mentions are detected with the patterns in ``entities`` and normalised to entities, so different
formats of one phone number, or the male and female forms of a surname, map to the same entity. Each
entity gets one surrogate across the corpus, formatted to match the layout and case of each mention.
Only documents with a mention are rewritten. Uses built-in Spark functions only.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_distinct,
    array_except,
    array_join,
    array_size,
    arrays_zip,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    initcap,
    length,
    lit,
    lower,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    size,
    sort_array,
    split,
    struct,
    transform,
    upper,
    when,
    zip_with,
)

from dueboard.functions.columns import first_matching_name
from dueboard.llm import entities
from dueboard.llm.entities import (
    ALPHANUMERIC,
    GIVEN_NAMES,
    IDENTIFIERS,
    NAME,
    GivenNames,
)
from dueboard.llm.frames import (
    left_join_sparse,
    select_keyed_texts,
    row_key,
    scratch_tables,
)
from dueboard.llm.surrogates import GIVEN_NAME, OTHER_NAME, assign_surrogates
from dueboard.session import materialize


def replace_pii(
    docs: DataFrame,
    secret: str,
    given_names: GivenNames = GIVEN_NAMES,
    count_column: str | None = None,
) -> DataFrame:
    """Replace names, addresses, account numbers and credentials in ``text``.

    A person is detected by a title or one of ``given_names`` before a surname; each part of that
    name is then replaced throughout the document. Known given names are swapped with others of the
    same script and gender. All other surrogates differ from every detected value. The mapping from
    entities to surrogates is one-to-one and independent of row order.

    All rows and columns are preserved regardless of ids and column names, and texts are never
    truncated for the search. Texts without a mention, including null and empty ones, are unchanged.
    Empty input returns an empty result.

    Args:
        secret: The key used to derive surrogates. Its digest appears in query plans and is enough
            to verify guesses, so treat event logs as being as sensitive as the secret.
        count_column: A column to add or overwrite with the number of mentions replaced.

    Raises:
        ValueError: A given name is the only one of its script and gender, so it cannot be swapped.
    """
    with scratch_tables() as materialize_temp:
        mentions = materialize_temp(
            _annotate_mentions(
                _find_mentions(select_keyed_texts(docs), given_names), given_names
            )
        )
        distinct_entities = materialize_temp(
            mentions.groupBy("kind", "value").agg(F.min("gender").alias("gender"))
        )
        surrogates = assign_surrogates(
            distinct_entities, secret, given_names, materialize_temp
        )
        sorted_replacements = sort_array(
            collect_set(struct("position", _format_surrogate().alias("text")))
        )
        edits = (
            mentions.join(surrogates, ["kind", "value"])
            .groupBy("row_key")
            .agg(
                F.max("names").alias("names"),
                sorted_replacements["text"].alias("replacements"),
            )
        )
        edits = materialize(edits, "replacements")

    text = col("row")["text"]
    segments = split(text, _mention_pattern(col("names")), -1)
    parts = zip_with(
        segments,
        "replacements",
        lambda segment, replacement: concat_ws("", segment, replacement),
    )
    rewritten = when(col("replacements").isNull(), text).otherwise(
        array_join(parts, "")
    )
    row = col("row").withField("text", rewritten)
    if count_column:
        row = row.withField(count_column, coalesce(array_size("replacements"), lit(0)))
    keyed_rows = docs.select(row_key().alias("row_key"), struct("*").alias("row"))
    return (
        left_join_sparse(keyed_rows, edits, "row_key")
        .select(row.alias("row"))
        .select("row.*")
    )


def _mention_pattern(names: Column) -> Column:
    """Build a regex matching any identifier or any of a document's ``names``, longest first."""
    alternatives = concat_ws(
        "|", lit(entities.ANY_IDENTIFIER_PATTERN), sort_array(names, asc=False)
    )
    return concat(
        lit(f"{entities.WORD_START}(?:"), alternatives, lit(f"){entities.WORD_END}")
    )


def _find_mentions(texts: DataFrame, given_names: GivenNames) -> DataFrame:
    """Return each ``mention`` and its ``position``; only a document's first row has ``names``."""

    def extract_titled_given_names(gender: str) -> Column:
        titled_name_pattern = rf"(?m)^{entities.any_word_pattern(entities.TITLES[gender])}\.? ({NAME}) {NAME}"
        return regexp_extract_all("persons", lit(titled_name_pattern), 1)

    persons = regexp_extract_all("text", lit(entities.person_pattern(given_names)), 0)
    name_parts = regexp_extract_all("persons", lit(NAME), 0)
    may_contain_pii = (size("names") > 0) | col("text").rlike(
        entities.IDENTIFIER_PREFILTER_PATTERN
    )
    matches = regexp_extract_all("text", _mention_pattern(col("names")), 0)
    genders = (entities.FEMALE, entities.MALE)
    gender = first_matching_name(
        {g: array_contains(g, col("mention")) for g in genders}, None
    )
    return (
        texts.withColumn("persons", array_join(array_distinct(persons), "\n"))
        .withColumn("names", array_except(name_parts, lit(entities.all_titles())))
        .withColumns({g: extract_titled_given_names(g) for g in genders})
        .select(
            "*", posexplode(when(may_contain_pii, matches)).alias("position", "mention")
        )
        .select(
            "row_key",
            "position",
            "mention",
            gender.alias("gender"),
            when(col("position") == 0, col("names")).alias("names"),
        )
    )


def _annotate_mentions(mentions: DataFrame, given_names: GivenNames) -> DataFrame:
    """Add the entity (``kind``, ``value``) and split each mention into ``prefix, body, suffix``."""
    mention, kind = col("mention"), col("kind")

    def extract_affix(patterns: dict[str, str]) -> Column:
        cases = (
            when(kind == k, regexp_extract(mention, p, 0)) for k, p in patterns.items()
        )
        return coalesce(*cases, lit(""))

    given_name_pattern = entities.any_word_pattern(
        name for names in given_names.values() for name in names
    )
    kind_patterns = {k: i.pattern for k, i in IDENTIFIERS.items()} | {
        GIVEN_NAME: given_name_pattern,
        OTHER_NAME: NAME,
    }
    kind_conditions = {
        name: mention.rlike(f"^(?:{pattern})$")
        for name, pattern in kind_patterns.items()
    }
    prefixes = {k: i.prefix for k, i in IDENTIFIERS.items()}
    suffixes = {k: i.suffix for k, i in IDENTIFIERS.items()} | {
        OTHER_NAME: entities.SURNAME_SUFFIX_PATTERN
    }
    body_start = length("prefix")
    body_end = length(mention) - length("suffix")
    alphanumeric_body = array_join(regexp_extract_all("body", lit(ALPHANUMERIC), 0), "")
    value = when(kind.isin("email", "ipv4"), col("body")).otherwise(alphanumeric_body)
    return (
        mentions.withColumn("kind", first_matching_name(kind_conditions, "secret"))
        .withColumns(
            {"prefix": extract_affix(prefixes), "suffix": extract_affix(suffixes)}
        )
        .withColumn("body", mention.substr(body_start + 1, body_end - body_start))
        .withColumn("value", lower(value))
        .drop("mention")
    )


def _format_surrogate() -> Column:
    """Format the surrogate with the punctuation and capitalisation of the mention."""

    def extract_alphanumerics(column: str) -> Column:
        return regexp_extract_all(column, lit(ALPHANUMERIC), 0)

    def format_character(slot: Column) -> Column:
        is_upper = slot["old"] != lower(slot["old"])
        replacement = when(is_upper, upper(slot["new"])).otherwise(slot["new"])
        return concat_ws("", slot["before"], replacement)

    slots = arrays_zip(
        split("body", ALPHANUMERIC, -1).alias("before"),
        extract_alphanumerics("body").alias("old"),
        extract_alphanumerics("surrogate").alias("new"),
    )
    body = (
        when(col("kind").isin(GIVEN_NAME, OTHER_NAME), initcap("surrogate"))
        .when(col("kind") == "ipv4", col("surrogate"))
        .otherwise(array_join(transform(slots, format_character), ""))
    )
    return concat("prefix", body, "suffix")
