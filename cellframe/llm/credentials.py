"""Credentials in texts, single ones and those in several parts.

Strong parts are reported wherever they stand: values assigned to a name such
as ``password`` or ``token``, access key ids, and long hexadecimal strings.
Weak parts, such as a user name, a mixed string of letters and digits or the
address of a service, say little by themselves.  They are reported where
complementary parts stand within the same scope of SCOPE characters.

All of it is DataFrame expressions.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cellframe.llm.components import saved
from cellframe.llm.tables import table
from cellframe.llm.text_arrays import free_name
from cellframe.session import run_folder

SCOPE = 200
REDACTED = "[credential]"


class Part(NamedTuple):
    """A kind of part: what it is to a credential, its pattern, and the shortest value (group ``value``) that counts."""

    role: str
    pattern: str
    value: int = 0
    length: int = 1
    strong: bool = False


# In the order in which spans with the same start are listed.
PARTS = {
    "assign": Part("secret", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", value=2, length=6, strong=True),
    "access": Part("identifier", r"AKIA[A-Z0-9]{16,}", strong=True),
    "hex": Part("secret", r"[0-9a-f]{24,}", strong=True),
    "user": Part("identifier", r"""(?i:user(?:_?name)?|login|account|client_?id|access_?key_?id)["']?\x20*[:=]\x20*["']?[A-Za-z0-9+/_.@=-]{3,}"""),
    "mixed": Part("secret", r"(?<![A-Za-z0-9+/_=-])(?=[A-Za-z+/_=-]*[0-9])(?=[a-z0-9+/_=-]*[A-Z])(?=[A-Z0-9+/_=-]*[a-z])[A-Za-z0-9+/_=-]{20,}+"),
    "endpoint": Part("endpoint", r"""(?:https?|wss?|ftp|ssh|jdbc:[a-z]+|postgres(?:ql)?|mysql|mongodb|redis|amqp)://[^\s"'<>]{3,}"""),
}


def pieces(text: Column, kind: str, part: Part) -> Column:
    """Matches of a part in order, each with the characters between it and the one before, as lengths.

    The text between matches comes from splitting at the same pattern.
    """
    between = F.split(text, part.pattern, -1)
    matches = F.regexp_extract_all(text, F.lit(part.pattern), F.lit(0))
    values = F.regexp_extract_all(text, F.lit(part.pattern), F.lit(part.value))
    every = F.transform(
        F.arrays_zip(F.slice(between, 1, F.size(matches)).alias("gap"), matches.alias("match"), values.alias("value")),
        lambda x, i: F.struct(
            F.lit(kind).alias("kind"),
            i.alias("number"),
            F.char_length(x["gap"]).alias("gap"),
            F.char_length(x["match"]).alias("length"),
            (F.char_length(x["value"]) >= part.length).alias("counts"),
        ),
    )
    return F.when(text.rlike(part.pattern), every).otherwise(F.array().cast("array<struct<kind:string,number:int,gap:int,length:int,counts:boolean>>"))


def with_neighbours(parts: DataFrame, scope: int) -> DataFrame:
    """Parts with ``by_identifier, by_secret, by_endpoint``: whether a part of that role stands within the scope, before or after.

    Both ends of every part are swept in the order of their places.  A start
    meets the last end before it, and an end the next start, so parts that
    overlap never vouch for each other.
    """
    ends = parts.withColumn("at_end", F.explode(F.array(F.lit(False), F.lit(True)))).withColumn("place", F.when(F.col("at_end"), F.col("end")).otherwise(F.col("start")))
    document = Window.partitionBy("doc_id", "row")
    before = document.orderBy("place", F.desc("at_end")).rowsBetween(Window.unboundedPreceding, -1)
    after = document.orderBy(F.desc("place"), "at_end").rowsBetween(Window.unboundedPreceding, -1)

    def near(role: str) -> Column:
        last_end = F.max(F.when(F.col("at_end") & (F.col("role") == role), F.col("place"))).over(before)
        next_start = F.min(F.when(~F.col("at_end") & (F.col("role") == role), F.col("place"))).over(after)
        gap = F.when(F.col("at_end"), next_start - F.col("place")).otherwise(F.col("place") - last_end)
        return F.coalesce(gap <= scope, F.lit(False)).alias(f"by_{role}")

    roles = ["identifier", "secret", "endpoint"]
    return ends.select(*parts.columns, *map(near, roles)).groupBy(*parts.columns).agg(*[F.max(f"by_{role}").alias(f"by_{role}") for role in roles])


def find_credentials(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", scope: int = SCOPE) -> DataFrame:
    """One row for each row of ``docs``: ``doc_id`` and ``parts``, an array of structs.

    A part has ``start, order, end, kind, strong, covered``.  Places are
    characters of the text, the end exclusive; ``covered`` is how far the parts
    before it reach.  Parts ascend by start, then in the order of PARTS.  A null
    text counts as empty.

    Interval join: the parts of a document are swept in the order of their
    places from either side, and each meets the nearest parts of the other
    roles.  A weak identifier needs a secret in its scope, a weak secret an
    identifier or an endpoint, and an endpoint both.  A mixed string within an
    address is part of the address and no secret, and parts that overlap don't
    complement each other.  Only places are shuffled, no text.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    found = F.concat(*[pieces(text, kind, part) for kind, part in PARTS.items()])
    rows = docs.select(F.col(id_col).alias("doc_id"), F.monotonically_increasing_id().alias("row"), found.alias("found"))
    rows = rows.select("doc_id", "row", F.inline_outer("found")).repartition("doc_id")  # all below keeps to this partitioning

    document = Window.partitionBy("doc_id", "row")
    of_kind = Window.partitionBy("doc_id", "row", "kind").orderBy("number").rowsBetween(Window.unboundedPreceding, 0)
    named = lambda value: F.create_map(*[F.lit(x) for i, (kind, part) in enumerate(PARTS.items()) for x in (kind, value(i, part))])[F.col("kind")]
    placed = rows.withColumn("end", F.sum(F.col("gap") + F.col("length")).over(of_kind)).select(
        "doc_id",
        "row",
        "kind",
        (F.col("end") - F.col("length")).alias("start"),
        "end",
        F.when(F.col("counts"), named(lambda i, part: part.role)).alias("role"),
        named(lambda i, part: i).alias("order"),
        named(lambda i, part: part.strong).alias("strong"),
    )
    before = document.orderBy("start", "order").rowsBetween(Window.unboundedPreceding, -1)
    address_end = F.max(F.when(F.col("role") == "endpoint", F.col("end"))).over(before)
    in_address = (F.col("kind") == "mixed") & F.coalesce(address_end > F.col("start"), F.lit(False))
    beside = with_neighbours(placed.withColumn("role", F.when(~in_address, F.col("role"))), scope)
    linked = (
        F.when(F.col("role") == "identifier", F.col("by_secret"))
        .when(F.col("role") == "secret", F.col("by_identifier") | F.col("by_endpoint"))
        .when(F.col("role") == "endpoint", F.col("by_identifier") & F.col("by_secret"))
    )
    reported = beside.withColumn("reported", F.col("role").isNotNull() & (F.col("strong") | linked))
    covered = F.coalesce(F.max(F.when(F.col("reported"), F.col("end"))).over(before), F.lit(0))
    part = F.when(F.col("reported"), F.struct("start", "order", "end", "kind", "strong", "covered"))
    return reported.withColumn("covered", covered).groupBy("doc_id", "row").agg(F.array_sort(F.collect_list(part)).alias("parts")).drop("row")


def redact_credentials(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """The documents with REDACTED in place of every reported part.

    Texts without any part pass through unmoved.  The others are set aside
    with a number for each row, and only they meet their parts again.
    """
    number = free_name(docs, "row_number")
    some = F.greatest(*[F.coalesce(F.col(text_col).rlike(part.pattern), F.lit(False)) for part in PARTS.values()])
    held = saved(docs.filter(some).withColumn(number, F.monotonically_increasing_id()), f"{run_folder(docs.sparkSession, 'credentials')}/texts")
    parts = find_credentials(held, number, text_col).withColumnRenamed("doc_id", number)
    at = free_name(docs, "parts")
    text = F.col(text_col)
    kept = F.transform(
        at,
        lambda x: F.concat(
            F.when(x["start"] > x["covered"], F.substring(text, x["covered"] + 1, x["start"] - x["covered"])).otherwise(""),
            F.when(x["start"] >= x["covered"], REDACTED).otherwise(""),
        ),
    )
    stop = F.coalesce(F.array_max(F.transform(at, lambda x: x["end"])), F.lit(0)).cast("int")
    clean = F.concat(F.array_join(kept, ""), F.substring(text, stop + 1, F.char_length(text)))
    changed = held.join(parts.withColumnRenamed("parts", at), number).withColumn(text_col, clean)
    return docs.filter(~some).union(changed.select(*docs.columns))


def spans(parts: Column) -> Column:
    """Parts as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(parts, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")


def document_credentials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credentials in all documents: numbers of the strong kinds, their digest, and all spans."""
    strong = F.filter("parts", lambda x: x["strong"])
    count = lambda kind: F.size(F.filter("parts", lambda x: x["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return find_credentials(table(spark, data_dir, "documents")).select(
        "doc_id", count("assign"), count("access"), count("hex"), F.sha2(spans(strong), 256).alias("base_sha256"), spans(F.col("parts")).alias("spans")
    )
