"""Find and mask personal data, with DataFrame functions only.

E-mail and IP addresses, card and phone numbers have known forms.  Keys, account numbers and local phone
numbers often have none, but the text in front of them gives them away.  Those patterns are not listed by hand:

1. Values of a telling form (valid addresses, card and phone numbers, hashes of usual lengths) are the seeds.
2. The text in front of a value, such as ``token = "`` or ``Phone: ``, is a pattern.
3. Patterns and values form a graph.  A pattern scores by the share of its values that are known without it: seeds, and
   values behind other patterns already trusted, which count as much as the best of those.
4. Patterns of high confidence are trusted, which makes more values known, and the rest is scored again for a few rounds.
5. Every value behind a trusted pattern is reported under the pattern's kind, whatever its own form.

Each match's offset follows from the lengths of the gaps and matches before it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pacekeep.sources.io import materialize

#: Possessive quantifiers and look-behinds keep the search linear; they change no match.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[ -]?+[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
    "secret": r"(?<![A-Za-z0-9_/+=.@-])(?:"
    r"[A-Za-z0-9._%+-]++@[A-Za-z0-9_-]++"  # an address without a domain
    r"|(?=[0-9A-Fa-f:]*+(?![0-9A-Za-z_/+=-]))(?:[0-9A-Fa-f]{0,4}+:){2,7}+[0-9A-Fa-f]{1,4}+"  # groups of an IPv6 address
    r"|(?=[0-9 ().-]{7})\(?[0-9]++\)?+(?:[ .-]{0,2}+\(?+[0-9]++\)?+)++(?![A-Za-z0-9_/+=@-])"  # groups of digits
    r"|(?=[A-Za-z_/+=-]*+[0-9])[A-Za-z0-9_/+=-]{8,}+)",
}
#: A text without this has no match that could be valid.
_NEEDED = {"email": "@", "ip": r"[0-9]\.[0-9]", "card": "[0-9 -]{12}", "phone": r"\+[0-9]", "secret": "[:=#\"'][^\\p{L}\n]{0,8}(?:[A-Za-z0-9_/+=-]{8}|[0-9:]|[A-Za-z0-9._%+-]++[@:])"}
BASE = ("email", "ip", "card", "phone")
SEED_FORM = r"^(?:[0-9a-f]{32}|[0-9a-f]{40}|[0-9a-f]{64})$"
#: Labels of hashes that anyone may see, such as ``sha256: `` or ``commit = ``.
CHECKSUM_LABEL = r"^(?:blake|checksum|commit|crc|digest|etag|hash|integrity|md|revision|sha)(?!\p{L})"
ROUNDS = 3
CONFIDENT = 0.65
_LABEL = r"(\p{L}+[^\p{L}\n]*[:=#\"'][^\p{L}\n]*)$"


def find_spans(docs: DataFrame) -> DataFrame:
    """Spans of personal data in ``text``: ``high``, ``low`` (the row's key), ``kind``, ``start``, ``end``, ``learned``.

    Offsets count code points and ``end`` is exclusive.  Matches of the four base kinds are the leftmost
    ones that do not overlap within a kind; those that fail its check are dropped without another try.
    ``learned`` spans were found by the text before them and may be of any kind.
    """
    matches = materialize(
        _keyed(docs)
        .select("high", "low", F.inline(F.flatten(F.array(*map(_matches, PATTERNS)))))
        .dropDuplicates(["high", "low", "kind", "number"]),
        "personal-matches",
    )
    before = Window.partitionBy("high", "low", "kind").orderBy("number")
    start = F.sum(F.col("gap") + F.length("match")).over(before) - F.length("match")
    spans = matches.withColumn("start", start).withColumn("end", start + F.length("match"))
    digits = F.regexp_replace("match", "[^0-9]", "")
    kind = F.col("kind")
    valid = (
        F.when(kind == "ip", F.col("match").rlike(r"^(?:0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])(?:\.|$)){4}$"))
        .when(kind == "card", F.length(digits).between(12, 19) & F.call_function("luhn_check", digits))
        .when(kind == "phone", F.length(digits).between(9, 15))
        .otherwise(True)
    )
    spans = spans.select("high", "low", "kind", "start", "end", "match", "label").where(valid)
    inside = F.max(F.when(F.col("kind").isin(*BASE), F.col("end"))).over(
        Window.partitionBy("high", "low").orderBy("start").rangeBetween(Window.unboundedPreceding, 0)
    )
    spans = materialize(spans.withColumn("inside", inside), "personal-spans")
    base = spans.where(F.col("kind").isin(*BASE)).select("high", "low", "kind", "start", "end", F.lit(False).alias("learned"))
    return base.union(_discovered(spans.where((F.col("label") != "") & (F.col("kind").isin(*BASE) | (F.coalesce("inside", F.lit(0)) <= F.col("start"))))))


def summarise_personal_data(docs: DataFrame) -> DataFrame:
    """Counts and places of personal data in every row of ``docs``.

    Returns ``doc_id``, ``n_email``, ``n_ip``, ``n_card``, ``n_phone``, ``base`` and ``spans``.  The last two list
    ``kind:start:end`` joined by commas, ordered by start and then kind; ``base`` and the counts have values of
    the four known forms only, ``spans`` also those that the text before them reveals.  Null and empty texts have none.  Repeated rows each get their result; other columns
    are ignored.
    """
    order = F.array_position(F.array(*map(F.lit, PATTERNS)), F.col("kind"))
    name = F.concat_ws(":", "kind", "start", "end")
    listed = F.collect_list(F.struct("start", order.alias("order"), "end", name.alias("name"), "learned"))
    joined = lambda spans: F.array_join(F.transform(spans, lambda span: span["name"]), ",")
    spans = find_spans(docs).groupBy("high", "low").agg(
        F.sort_array(listed).alias("all"), *[F.count_if((F.col("kind") == kind) & ~F.col("learned")).alias(f"n_{kind}") for kind in BASE]
    )
    return (
        _keyed(docs)
        .select("doc_id", "high", "low")
        .join(spans, ["high", "low"], "left")
        .select(
            "doc_id",
            *[F.coalesce(f"n_{kind}", F.lit(0)).alias(f"n_{kind}") for kind in BASE],
            F.coalesce(joined(F.filter("all", lambda span: ~span["learned"])), F.lit("")).alias("base"),
            F.coalesce(joined(F.col("all")), F.lit("")).alias("spans"),
        )
    )


def mask_personal_data(docs: DataFrame) -> DataFrame:
    """``docs`` with each span of personal data in ``text`` replaced by its kind, such as ``<EMAIL>``.

    Overlapping spans are replaced together, under the kind that starts first.  Other columns stay as they are.
    """
    row = Window.partitionBy("high", "low").orderBy("start", "end")
    reach = F.max("end").over(row.rowsBetween(Window.unboundedPreceding, -1))
    merged = (
        find_spans(docs)
        .withColumn("group", F.sum(F.when(F.col("start") < reach, 0).otherwise(1)).over(row.rowsBetween(Window.unboundedPreceding, 0)))
        .groupBy("high", "low", "group")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"), F.min(F.struct("start", "kind"))["kind"].alias("kind"))
        .withColumn("from", F.coalesce(F.lag("end").over(Window.partitionBy("high", "low").orderBy("start")), F.lit(0)))
        .groupBy("high", "low")
        .agg(F.sort_array(F.collect_list(F.struct("from", "start", "end", "kind"))).alias("spans"))
    )
    merged = materialize(merged, "personal-merged").alias("found")
    text = F.col("docs.text")
    pieces = F.transform(
        "found.spans",
        lambda s: F.concat(F.substring(text, s["from"].cast("int") + 1, (s["start"] - s["from"]).cast("int")), F.lit("<"), F.upper(s["kind"]), F.lit(">")),
    )
    rest = F.substring(text, F.element_at("found.spans", -1)["end"].cast("int") + 1, F.length(text))
    high, low = _key(F.col("docs.doc_id"), text)
    masked = F.when(F.col("found.spans").isNull(), text).otherwise(F.concat(F.array_join(pieces, ""), rest))
    return (
        docs.alias("docs")
        .join(merged, (high == F.col("found.high")) & (low == F.col("found.low")), "left")
        .select(*[masked.alias(name) if name == "text" else F.col(f"docs.`{name}`") for name in docs.columns])
    )


def _key(doc_id: Column, text: Column) -> tuple[Column, Column]:
    return F.xxhash64(doc_id, text), F.xxhash64(F.lit(1), doc_id, text)


def _keyed(docs: DataFrame) -> DataFrame:
    high, low = _key(F.col("doc_id"), F.col("text"))
    return docs.select("doc_id", "text", high.alias("high"), low.alias("low"))


def _matches(kind: str) -> Column:
    """All matches of a kind in order, each with the length of the gap before it."""
    gaps = F.split("text", PATTERNS[kind], -1)
    found = F.regexp_extract_all("text", F.lit(PATTERNS[kind]), F.lit(0))
    label = lambda gap: F.regexp_extract(F.lower(F.right(gap, F.lit(40))), _LABEL, 1)
    rows = F.transform(
        F.arrays_zip(found.alias("match"), gaps.alias("gap")),
        lambda pair, i: F.struct(
            F.lit(kind).alias("kind"),
            i.alias("number"),
            F.length(pair["gap"]).cast("long").alias("gap"),
            pair["match"].alias("match"),
            label(pair["gap"]).alias("label"),
        ),
    )
    rows = F.filter(rows, lambda row: row["match"].isNotNull())  # the gap after the last match
    return F.when(F.col("text").rlike(_NEEDED[kind]), rows).otherwise(F.array().cast("array<struct<kind:string,number:int,gap:bigint,match:string,label:string>>"))


def _discovered(spans: DataFrame) -> DataFrame:
    """Values of no known form behind a trusted pattern, and hashes that no label calls a checksum.

    A pattern is scored until it is trusted and never again, so the values that it reveals are no evidence for itself.
    """
    hashed = F.col("match").rlike(SEED_FORM) & ~F.col("label").rlike(CHECKSUM_LABEL)
    seed = F.when(F.col("kind") != "secret", F.col("kind")).when(hashed, "secret")
    spans = spans.withColumn("seed", seed).withColumnRenamed("label", "pattern")
    edges = materialize(spans.select("pattern", "match", "seed").distinct(), "personal-graph")
    seeds = edges.where("seed is not null").select("match", F.col("seed").alias("kind"), F.lit(1.0).alias("score"))
    edges = edges.select("pattern", "match").distinct()
    sizes = edges.groupBy("pattern").agg(F.count("*").alias("size"))
    trusted = sizes.select("pattern", F.lit("").alias("kind"), F.lit(0.0).alias("score")).where("false")
    for _ in range(ROUNDS):
        revealed = edges.join(trusted, "pattern").select("match", "kind", "score")
        known = seeds.union(revealed).groupBy("match", "kind").agg(F.max("score").alias("score"))
        scores = (
            edges.join(trusted, "pattern", "left_anti")
            .join(known, "match")
            .groupBy("pattern", "kind")
            .agg(F.sum("score").alias("total"))
            .join(sizes, "pattern")
            .select("pattern", "kind", (F.col("total") / (F.col("size") + 1)).alias("score"))
        )
        best = scores.where(F.col("score") >= CONFIDENT).groupBy("pattern").agg(F.max(F.struct("score", "kind")).alias("best"))
        trusted = materialize(trusted.union(best.select("pattern", "best.kind", "best.score")), "personal-patterns")
    return (
        spans.where("kind = 'secret'")
        .join(trusted.select("pattern", F.col("kind").alias("trusted")), "pattern", "left")
        .withColumn("kind", F.coalesce("seed", "trusted"))
        .where("kind is not null")
        .select("high", "low", "kind", "start", "end", F.lit(True).alias("learned"))
    )
