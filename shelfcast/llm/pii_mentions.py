"""Extract PII mentions and candidate identifiers with their surrounding context.

Only DataFrame expressions are used. The regexes are possessive and anchored at the start of a run.
This does not change the matches, but ensures linear time and constant stack depth on any input.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_prepend,
    arrays_zip,
    col,
    concat,
    desc,
    forall,
    inline,
    left,
    length,
    lit,
    octet_length,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    reverse,
    right,
    size,
    split,
    struct,
    transform,
    translate,
    when,
)

from shelfcast.llm.columns import document_key

# Regexes for the kinds of PII that have a recognizable format.
FORMATS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
IDENTIFIER = "identifier"
KINDS = (*FORMATS, IDENTIFIER)

# A token with a digit, "@" or "_". Parts may be joined by punctuation or a space between digits.
_CANDIDATE_PATTERN = (
    r"(?<![\p{L}\w@])(?<![\w@][.+/:-])(?=(?:[A-Za-z]++[.+/:-]?)*+[0-9@_])"
    r"[\w@]++(?:(?:[.+/:-]|(?<=[0-9]) (?=[0-9]))[\w@]++)*+"
)
_IDENTIFIER_LENGTHS = (6, 4096)
_CONTEXT_LENGTH = 48
# A credential keyword and an assignment operator. Whitespace must be bounded in a lookbehind.
_PADDING = f"{{0,{_CONTEXT_LENGTH}}}"
_CREDENTIAL_PATTERN = (
    r"(?i:password|passwd|secret|token|(?:api|access)[ _-]?key|user[ _-]?name|(?<!\p{L})pin)"
    rf"[\"']?\s{_PADDING}[:=]\s{_PADDING}[\"']?"
)
# A word or quoted phrase assigned to a credential on the same line. Cheap checks run first.
_ASSIGNED_VALUE_PATTERN = (
    rf"(?<![\p{{L}}\w@])(?<!\p{{L}} )(?<=[:=][ \t]{_PADDING}[\"']?)(?<={_CREDENTIAL_PATTERN})"
    r"(?:(?<=[\"'])\p{L}[\p{L} ]*+(?=[\"'])"
    r"|[\p{L}\w@]++(?:(?:[.+/:-]|[!#$%*^~]++|(?<=[0-9]) (?=[0-9]))[\p{L}\w@]++)*+)"
)
# Luhn lookup table: the digit sum of 2 * d for each digit d.
_LUHN_DOUBLES = "0246813579"


def find_mentions(docs: DataFrame) -> DataFrame:
    """Return one row per valid `FORMATS` match and per candidate identifier not overlapping one.

    The columns are the `document` key, `kind`, `value`, the `left` and `right` context, and the
    span in code points (`start`, `end`) and UTF-8 bytes (`start_byte`, `end_byte`). A value that
    `is_assigned` to a keyword like "password" is a candidate even if it is short or all letters.
    """
    match_window = Window.partitionBy("document", "kind").orderBy("number")
    mentions = (
        _extract_matches(docs)
        .repartition("document")
        .distinct()
        .withColumn("end", F.sum("advance").over(match_window))
        .withColumn("end_byte", F.sum("byte_advance").over(match_window))
        .filter(col("mention").isNotNull())
        .select("document", "kind", "mention.*", "end", "end_byte")
        .withColumn("start", col("end") - length("value"))
        .withColumn("start_byte", col("end_byte") - octet_length("value"))
    )
    has_format = col("kind") != IDENTIFIER
    doc_window = Window.partitionBy("document")
    prev_end = F.max(when(has_format, col("end"))).over(doc_window.orderBy("start"))
    next_start = F.min(when(has_format, col("start"))).over(
        doc_window.orderBy(desc("start"))
    )
    overlaps = (prev_end > col("start")) | (next_start < col("end"))
    flagged = mentions.withColumn("covered", ~has_format & overlaps.eqNullSafe(True))
    return flagged.filter(~col("covered")).drop("covered")


def _extract_matches(docs: DataFrame) -> DataFrame:
    """Return each regex match with its end offset relative to the end of the previous match.

    Invalid matches have a null `mention`. Spark does not expose match positions, so offsets are
    derived from the gaps produced by splitting on the same pattern.
    """
    scans = [
        struct(
            lit(kind).alias("kind"),
            regexp_extract_all("text", lit(pattern), 0).alias("value"),
            split("text", pattern).alias("before"),
        )
        for kind, pattern in {
            **FORMATS,
            IDENTIFIER: f"{_ASSIGNED_VALUE_PATTERN}|{_CANDIDATE_PATTERN}",
        }.items()
    ]
    after = F.slice("before", 2, size("value")).alias("after")
    # Include the previous match: a key like "db_password" is itself a match, so is not in the gap.
    previous = array_prepend("value", "").alias("previous")
    prefix = right(concat("previous", "before"), lit(_CONTEXT_LENGTH))
    mention = struct(
        "value",
        "is_assigned",
        right("before", lit(_CONTEXT_LENGTH)).alias("left"),
        left("after", lit(_CONTEXT_LENGTH)).alias("right"),
    )
    is_valid = _is_valid(col("kind"), col("value"), col("is_assigned"))
    return (
        docs.filter(col("text").rlike("[0-9@_:=]"))
        .select(document_key().alias("document"), "text")
        .select("document", inline(array(*scans)))
        .select(
            "document",
            "kind",
            posexplode(arrays_zip("value", "before", after, previous)),
        )
        .select("document", "kind", "pos", "col.*")
        .filter(col("value").isNotNull())
        .withColumn("is_assigned", prefix.rlike(f"{_CREDENTIAL_PATTERN}$"))
        .select(
            "document",
            "kind",
            col("pos").alias("number"),
            (length("before") + length("value")).alias("advance"),
            (octet_length("before") + octet_length("value")).alias("byte_advance"),
            when(is_valid, mention).alias("mention"),
        )
    )


def _is_valid(kind: Column, value: Column, is_assigned: Column) -> Column:
    digits = regexp_replace(value, "[^0-9]", "")
    has_valid_octets = forall(
        split(value, r"\."), lambda octet: octet.try_cast("int") <= 255
    )
    return (
        when(kind == "email", True)
        .when(kind == "ip", has_valid_octets)
        .when(kind == "card", length(digits).between(13, 19) & _passes_luhn(digits))
        .when(kind == "phone", length(digits).between(9, 15))
        .otherwise(is_assigned | length(value).between(*_IDENTIFIER_LENGTHS))
    )


def _passes_luhn(digits: Column) -> Column:
    def apply_weight(digit: Column, index: Column) -> Column:
        doubled = translate(digit, "0123456789", _LUHN_DOUBLES)
        return when(index % 2 == 1, doubled).otherwise(digit).try_cast("int")

    weighted_digits = transform(split(reverse(digits), ""), apply_weight)
    return aggregate(weighted_digits, lit(0), lambda acc, digit: acc + digit) % 10 == 0
