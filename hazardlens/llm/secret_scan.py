"""Finding secrets in every version of every document, scanning each text once.

A ledger table remembers which texts were scanned with which rule versions.
Texts are addressed by the SHA-256 of their content, so copies, renamed
documents and unchanged versions cost nothing: only unseen pairs of text and
rule version are scanned, and the findings are joined back to every document
that holds the text.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hazardlens.llm.quality import let
from hazardlens.session import new_output_dir, stored

# Matches of one text that are handled one after another.
BLOCK = 512
LEDGER_SCHEMA = "blob string, rule string, spans array<struct<start:int,end:int>>"


@dataclass(frozen=True)
class SecretRule:
    """A pattern whose matches count if capture group ``group`` has ``least`` characters.

    A match that is too short is dropped, and the search goes on after its end.
    Raise ``version`` with every change: texts are then scanned with it again.
    """

    name: str
    pattern: str
    least: int
    group: int = 0
    version: int = 1

    @property
    def key(self) -> str:
        return f"{self.name}@{self.version}"


RULES = (
    SecretRule("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
               least=6, group=2),
    SecretRule("access", "AKIA[A-Z0-9]+", least=20),
    # Runs are whole, so asking for the length in the pattern finds the same spans.
    SecretRule("hex", "[0-9a-f]{24,}", least=24),
)


def _fold(items: Column, parts_type: str, step) -> Column:
    """Fold an array in blocks: ``step`` takes a place in the text and a block, and returns (at, part).

    Appending to an array copies it.  Only the short parts of one block are
    appended one by one, so a text with very many matches takes time in
    proportion to them.  Returns the last place and all parts.
    """
    def fold(items: Column) -> Column:
        count = F.ceil(F.size(items) / BLOCK).cast("int")
        blocks = F.transform(F.sequence(F.lit(1), F.greatest(count, F.lit(1))), lambda i: F.slice(items, (i - 1) * BLOCK + 1, BLOCK))
        zero = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{parts_type}>").alias("parts"))
        return F.aggregate(blocks, zero, lambda done, block: let(
            step(done["at"], block), lambda own: F.struct(own["at"].alias("at"), F.array_append(done["parts"], own["part"]).alias("parts"))))
    return let(items, fold)


def spans_of(text: Column, rule: SecretRule) -> Column:
    """Start and end (exclusive, in code points) of the rule's matches, leftmost first."""
    pattern = F.lit(rule.pattern)
    gaps = F.transform(F.split(text, rule.pattern, -1), lambda gap: F.length(gap))
    lengths = F.transform(F.regexp_extract_all(text, pattern, F.lit(0)), lambda found: F.length(found))
    values = F.transform(F.regexp_extract_all(text, pattern, F.lit(rule.group)), lambda found: F.length(found))
    nothing = F.array().cast("array<struct<start:int,end:int>>")

    def add(done: Column, match: Column) -> Column:
        start = done["at"] + match["gap"]
        end = start + match["length"]
        span = F.struct(start.alias("start"), end.alias("end"))
        return F.struct(end.alias("at"), F.when(match["value"] >= rule.least, F.array_append(done["spans"], span))
                        .otherwise(done["spans"]).alias("spans"))

    # The text is gap, match, gap, match, ..., gap; the zip's last entry has no match.
    matches = F.filter(F.arrays_zip(gaps.alias("gap"), lengths.alias("length"), values.alias("value")),
                       lambda match: match["length"].isNotNull())

    def block_spans(at: Column, block: Column) -> Column:
        return F.aggregate(block, F.struct(at.alias("at"), nothing.alias("spans")), add,
                           lambda done: F.struct(done["at"].alias("at"), done["spans"].alias("part")))

    found = F.flatten(_fold(matches, "array<struct<start:int,end:int>>", block_spans)["parts"])
    return F.when(text.rlike(rule.pattern), found).otherwise(nothing)


def scan(docs: DataFrame, ledger: str, rules: Sequence[SecretRule] = RULES, *, id_col: str = "doc_id",
         text_col: str = "text") -> DataFrame:
    """(id, blob, spans) for every row of ``docs``, with the spans of all rules as (start, rank, end, kind) in order.

    ``ledger`` is a folder that successive calls share; it gets the new pairs
    of text and rule version.  Null and empty texts hold no secrets.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text"))
    manifest = stored(texts.select("id", F.sha2("text", 256).alias("blob")), "secret-manifest")
    wanted = (manifest.select("blob").distinct()
              .select("blob", F.explode(F.array(*(F.lit(r.key) for r in rules))).alias("rule")))
    try:
        known = spark.read.schema(LEDGER_SCHEMA).parquet(ledger)
        wanted = wanted.join(known.select("blob", "rule"), ["blob", "rule"], "left_anti")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
    unseen = wanted.groupBy("blob").agg(F.collect_set("rule").alias("due"))
    # One row of each unseen text is scanned; rows without an id are told apart by their text alone.
    first = manifest.groupBy("blob").agg(F.min("id").alias("id")).join(unseen, "blob")
    named = texts.join(first.where("id IS NOT NULL"), "id").where(F.sha2("text", 256) == F.col("blob"))
    nameless = (texts.where("id IS NULL").select("text").distinct().withColumn("blob", F.sha2("text", 256))
                .join(first.where("id IS NULL").drop("id"), "blob"))
    due = named.select("blob", "due", "text").unionByName(nameless.select("blob", "due", "text"))
    results = due.select("blob", F.explode(F.array(*(
        F.when(F.array_contains("due", r.key), F.struct(F.lit(r.key).alias("rule"), spans_of(F.col("text"), r).alias("spans")))
        for r in rules))).alias("result"))
    (results.where("result IS NOT NULL").select("blob", "result.rule", "result.spans")
     .dropDuplicates(["blob", "rule"]).write.mode("append").parquet(ledger))
    keys = [r.key for r in rules]
    rank = F.array_position(F.array(*map(F.lit, keys)), F.col("rule")).cast("int")
    found = (spark.read.schema(LEDGER_SCHEMA).parquet(ledger).where(F.col("rule").isin(keys) & (F.size("spans") > 0))
             .dropDuplicates(["blob", "rule"])
             .select("blob", F.transform("spans", lambda s: F.struct(
                 s["start"].alias("start"), rank.alias("rank"), s["end"].alias("end"),
                 F.substring_index("rule", "@", 1).alias("kind"))).alias("spans"))
             .groupBy("blob").agg(F.sort_array(F.flatten(F.collect_list("spans"))).alias("spans")))
    return (manifest.join(found, "blob", "left")
            .select(F.col("id").alias(id_col), "blob",
                    F.coalesce("spans", F.array().cast(found.schema["spans"].dataType)).alias("spans")))


def secret_report(docs: DataFrame, ledger: str | None = None, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document the number of secrets of each kind, their spans as ``kind:start:end`` and the spans' SHA-256."""
    found = scan(docs, ledger or new_output_dir(docs.sparkSession, "secret-ledger"), id_col=id_col, text_col=text_col)
    spans = F.array_join(F.transform("spans", lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(rule: SecretRule) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == rule.name)).cast("long").alias(f"n_{rule.name}")

    return found.select(id_col, *map(count, RULES), F.sha2(spans, 256).alias("base_sha256"), spans.alias("spans"))


def without_secrets(docs: DataFrame, ledger: str | None = None, *, id_col: str = "doc_id", text_col: str = "text",
                    mask: str = "[redacted]") -> DataFrame:
    """``docs`` with every secret replaced by ``mask``; documents without secrets stay as they are."""
    found = (scan(docs, ledger or new_output_dir(docs.sparkSession, "secret-ledger"), id_col=id_col, text_col=text_col)
             .where(F.size("spans") > 0).select("blob", F.col("spans").alias("secret_spans")).dropDuplicates(["blob"]))

    def masked(text: Column, spans: Column) -> Column:
        def block_text(base: Column, block: Column) -> Column:
            # Places are looked up from the block's own piece of text, not from the start of all of it.
            reach = F.greatest(F.array_max(F.transform(block, lambda span: span["end"])), base)

            def cut(piece: Column) -> Column:
                def step(done: Column, span: Column) -> Column:
                    between = F.substring(piece, done["at"] - base + 1, F.greatest(span["start"], done["at"]) - done["at"])
                    # A span that overlaps the last one only extends it.
                    overlaps = (span["start"] < done["at"]) & (done["at"] > 0)
                    return F.when(span["end"] > done["at"], F.struct(
                        span["end"].alias("at"),
                        F.when(overlaps, done["parts"]).otherwise(F.array_append(done["parts"], F.concat(between, F.lit(mask)))).alias("parts"))
                    ).otherwise(done)
                start = F.struct(base.alias("at"), F.array().cast("array<string>").alias("parts"))
                return F.aggregate(block, start, step, lambda done: F.struct(done["at"].alias("at"), F.array_join(done["parts"], "").alias("part")))
            return let(F.substring(text, base + 1, reach - base), cut)

        return let(_fold(spans, "string", block_text),
                   lambda done: F.concat(F.array_join(done["parts"], ""), F.substring(text, done["at"] + 1, F.length(text))))

    rows = docs.select(F.struct("*").alias("row"), F.sha2(F.coalesce(text_col, F.lit("")), 256).alias("blob"))
    return (rows.join(found, "blob", "left")
            .withColumn("clean", F.when(F.col("secret_spans").isNotNull(), masked(F.col("row")[text_col], F.col("secret_spans")))
                        .otherwise(F.col("row")[text_col]))
            .select(F.col("row").withField(text_col, F.col("clean")).alias("row")).select("row.*"))
