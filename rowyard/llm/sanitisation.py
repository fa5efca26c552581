"""Redact PII and correlated terms from which the redacted values could be inferred.

Each identifier in a text is a protected entity c with information content IC(c) = -log p(c).
A term t in the same text discloses PMI(c; t) = log p(c | t) / p(c) of that information, estimated
from the corpus-wide document frequencies of c, t and both together. A term that discloses too large
a fraction is generalised to its prefix if the prefix is safe, and is removed otherwise. The whole
pipeline runs as Spark SQL.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_position,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    count_if,
    explode,
    flatten,
    floor,
    inline,
    left,
    length,
    lit,
    log,
    lower,
    min_by,
    monotonically_increasing_id,
    regexp_extract_all,
    sequence,
    sha2,
    size,
    sort_array,
    struct,
    transform,
    upper,
    when,
    xxhash64,
)

from rowyard.functions.binding import bind
from rowyard.llm import corpus, identifiers
from rowyard.llm.execution import materialise
from rowyard.llm.groups import salted_join, with_group_aggregates
from rowyard.session import task_count, temporary_settings

KINDS = (*identifiers.PATTERNS, "generalised", "removed")

_TERM = r"[\p{L}\p{N}]+"
_SPAN_BOUNDS = ("start", "end")
# Allow co-partitioned joins on rows already partitioned by text, so terms are never shuffled.
_COPARTITIONED_JOIN_SETTINGS = {
    "spark.sql.requireAllClusterKeysForCoPartition": "false"
}


@dataclass(frozen=True)
class DisclosurePolicy:
    """Thresholds for deciding whether a term discloses a protected entity.

    A term is unsafe if it discloses more than ``max_share`` of an entity's information content.
    PMI is inflated for single occurrences, so a term and an entity must co-occur in at least
    ``min_documents`` documents to count as associated. Proximity is stronger evidence: if any
    occurrence of the term starts or ends within ``near_chars`` of the entity, each shared document
    counts ``near_weight`` times. With the defaults one document is then enough, so even the rarest
    entity is evaluated. A generalised term keeps its first ``stem_chars`` characters.
    """

    max_share: float = 0.9
    min_documents: int = 3
    stem_chars: int = 3
    near_chars: int = 60
    near_weight: int = 3


def sanitise(
    documents: DataFrame, policy: DisclosurePolicy = DisclosurePolicy()
) -> DataFrame:
    """Add ``sanitised_text`` and ``spans`` (kind, start, end), sorted by kind, then start.

    Offsets are in code points. Terms are case-insensitive alphanumeric sequences and are evaluated
    only against entities in the same text, so a text without identifiers is unchanged. Null text
    becomes an empty string. Overlapping identifiers of different kinds get a single replacement.
    Every row counts as a document, including duplicates and rows with a null id.
    """
    texts = corpus.select_keyed_texts(documents)
    candidates = texts.filter(identifiers.may_contain_identifier(col("text")))
    candidates = materialise(
        candidates.withColumn("row_no", monotonically_increasing_id())
    )
    matches = materialise(identifiers.find_identifiers(candidates))
    mentions = materialise(_get_entity_mentions(matches))
    terms = _extract_terms(candidates.join(matches, "row_no", "semi"), policy)
    nearby_forms = _materialise_copartitioned(
        _find_nearby_forms(mentions, terms, policy)
    )
    cooccurrences = _find_cooccurrences(candidates, mentions, nearby_forms, policy)
    unsafe = materialise(_find_unsafe_forms(texts, cooccurrences, nearby_forms, policy))

    placeholder = concat(lit("["), upper("kind"), lit("]")).alias("replacement")
    spans = matches.select("row_no", "kind", "start", "end", placeholder)
    spans = spans.unionByName(
        _materialise_copartitioned(_term_spans(candidates, unsafe, policy))
    )
    redactions = _collect_spans_and_edits(spans).join(candidates.drop("text"), "row_no")
    redactions = redactions.drop("row_no").dropDuplicates(["doc_id", "text_key"])
    return corpus.with_joined_results(documents, redactions, _build_sanitised_columns)


def _repartition_by_text(rows: DataFrame) -> DataFrame:
    return rows.repartition(task_count(rows.sparkSession), "row_no")


def _materialise_copartitioned(rows: DataFrame) -> DataFrame:
    with temporary_settings(rows.sparkSession, _COPARTITIONED_JOIN_SETTINGS):
        return materialise(rows)


def _get_entity_mentions(found: DataFrame) -> DataFrame:
    """Return row_no, entity, entity_documents, start and end for each identifier match.

    Entities that occur in exactly the same documents have identical statistics and are merged.
    This avoids a cross product of addresses and terms for a heavily duplicated contact list.
    """
    positions = collect_list(struct("start", "end")).alias("places")
    doc_entities = found.groupBy("row_no", "entity").agg(positions)
    with_stats = with_group_aggregates(
        doc_entities,
        "entity",
        "row_no",
        entity_documents=(F.sum, lit(1)),
        company=(F.sum, xxhash64("row_no").cast("decimal(28, 0)")),
    )
    entity = col("company").alias("entity")
    return with_stats.select("row_no", entity, "entity_documents", inline("places"))


def _stem(term: Column, policy: DisclosurePolicy) -> Column:
    return concat(left(term, lit(policy.stem_chars)), lit("*"))


def _explode_forms(policy: DisclosurePolicy) -> Column:
    """Explode a text into one row per distinct term and one per distinct stem."""
    terms = transform(
        regexp_extract_all("text", lit(_TERM), 0), lambda term: lower(term)
    )

    def with_stems(distinct_terms: Column) -> Column:
        stems = transform(distinct_terms, lambda term: _stem(term, policy))
        return concat(distinct_terms, array_distinct(stems))

    return explode(bind(array_distinct(terms), with_stems)).alias("form")


def _extract_terms(texts: DataFrame, policy: DisclosurePolicy) -> DataFrame:
    """Return each term occurrence with its position, lowercase form and stem."""
    form = lower("value")
    terms = identifiers.locate_matches(_repartition_by_text(texts), {"term": _TERM})
    return terms.withColumns({"form": form, "stem": _stem(form, policy)})


def _find_nearby_forms(
    mentions: DataFrame, terms: DataFrame, policy: DisclosurePolicy
) -> DataFrame:
    """Return (entity, form) pairs for terms near the entity in any text, and for their stems.

    Offsets are bucketed into cells so that a term is joined only to nearby identifiers.
    """
    max_distance = policy.near_chars

    def cell_id(offset_col: str) -> Column:
        return floor(col(offset_col) / (2 * max_distance + 1))

    low = col("start") - max_distance
    high = col("end") + max_distance
    ranges = mentions.select("row_no", "entity", low.alias("low"), high.alias("high"))
    ranges = ranges.withColumn(
        "cell", explode(sequence(cell_id("low"), cell_id("high")))
    )
    bucketed = terms.withColumn(
        "cell", explode(array_distinct(array(*map(cell_id, _SPAN_BOUNDS))))
    )
    starts_near, ends_near = (
        col(bound).between(col("low"), col("high")) for bound in _SPAN_BOUNDS
    )
    nearby = bucketed.join(
        _repartition_by_text(ranges).hint("merge"), ["row_no", "cell"]
    ).filter(starts_near | ends_near)
    return nearby.select(
        "entity", explode(array("form", "stem")).alias("form")
    ).distinct()


def _find_cooccurrences(
    candidates: DataFrame,
    mentions: DataFrame,
    nearby_forms: DataFrame,
    policy: DisclosurePolicy,
) -> DataFrame:
    """Return row_no, entity, entity_documents and form for each text's candidate pairs.

    An entity in fewer than ``min_documents`` documents can be associated only with nearby forms.
    """
    doc_entities = materialise(mentions.drop(*_SPAN_BOUNDS).distinct())
    is_frequent = col("entity_documents") >= policy.min_documents
    frequent = doc_entities.filter(is_frequent).join(candidates, "row_no")
    doc_forms = _repartition_by_text(candidates).select(
        "row_no", _explode_forms(policy)
    )
    rare_pairs = _repartition_by_text(
        doc_entities.filter(~is_frequent).join(nearby_forms, "entity")
    )
    rare = _materialise_copartitioned(
        doc_forms.join(rare_pairs.hint("merge"), ["row_no", "form"])
    )
    return frequent.select(*doc_entities.columns, _explode_forms(policy)).unionByName(
        rare
    )


def _find_unsafe_forms(
    texts: DataFrame,
    cooccurrences: DataFrame,
    nearby_forms: DataFrame,
    policy: DisclosurePolicy,
) -> DataFrame:
    """Return (row_no, form) for terms and stems that exceed the disclosure limit in their text."""
    pair_key = struct("entity", "form")
    cooccurrences = cooccurrences.withColumn("link", pair_key)
    pairs = cooccurrences.groupBy("link", "entity_documents").agg(
        count("*").alias("both")
    )
    weights = nearby_forms.select(
        pair_key.alias("link"), lit(policy.near_weight).alias("weight")
    )
    weighted_count = col("both") * coalesce("weight", lit(1))
    pairs = pairs.join(weights, "link", "left").filter(
        weighted_count >= policy.min_documents
    )
    pairs = materialise(pairs.withColumn("form", col("link.form")))

    doc_frequencies = texts.select(_explode_forms(policy)).groupBy("form").count()
    information_content = math.log(max(texts.count(), 1)) - log("entity_documents")
    pmi = information_content + log(col("both") / col("count"))
    pair_stats = salted_join(pairs, doc_frequencies, "form", "link")
    unsafe_pairs = materialise(
        pair_stats.filter(pmi > policy.max_share * information_content)
    )
    unsafe = salted_join(cooccurrences, unsafe_pairs.select("link"), "link", "row_no")
    return unsafe.select("row_no", "form").distinct()


def _term_spans(
    candidates: DataFrame, unsafe: DataFrame, policy: DisclosurePolicy
) -> DataFrame:
    terms = _extract_terms(candidates.join(unsafe, "row_no", "semi"), policy)
    unsafe = _repartition_by_text(unsafe).hint("merge")
    unsafe_stems = unsafe.toDF("row_no", "stem").withColumn("unsafe_stem", lit(True))
    matches = terms.join(unsafe, ["row_no", "form"]).join(
        unsafe_stems, ["row_no", "stem"], "left"
    )
    can_generalise = col("unsafe_stem").isNull() & (length("value") > policy.stem_chars)
    kind = when(can_generalise, "generalised").otherwise("removed")
    masked = when(can_generalise, _stem(col("value"), policy)).otherwise("[REMOVED]")
    return matches.select(
        "row_no", kind.alias("kind"), "start", "end", masked.alias("replacement")
    )


def _collect_spans_and_edits(spans: DataFrame) -> DataFrame:
    """Collect each row's spans, plus one edit per cluster of overlapping spans."""
    rank = array_position(lit(list(KINDS)), col("kind"))
    ranked = spans.withColumn("rank", rank)
    span_window = Window.partitionBy("row_no").orderBy("start", "rank")
    prev_max_end = F.max("end").over(
        span_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    clustered = ranked.withColumn("covered", coalesce(prev_max_end, lit(0))).withColumn(
        "cluster", count_if(col("start") >= col("covered")).over(span_window)
    )
    # A term inside an identifier is redacted with it and is not reported separately.
    is_reported = (col("rank") <= len(identifiers.PATTERNS)) | (
        col("end") > col("covered")
    )
    clusters = clustered.filter(is_reported).groupBy("row_no", "cluster")
    edits = clusters.agg(
        collect_list(struct("rank", "start", "end", "kind")).alias("spans"),
        F.min("start").alias("start"),
        F.max("end").alias("end"),
        min_by("replacement", "rank").alias("replacement"),
    )
    return edits.groupBy("row_no").agg(
        sort_array(flatten(collect_list("spans"))).alias("spans"),
        sort_array(collect_list(struct("start", "end", "replacement"))).alias("edits"),
    )


def _build_sanitised_columns(found: Column) -> dict[str, Column]:
    text = corpus.text_or_empty()
    spans = transform(
        coalesce(found["spans"], array()),
        lambda span: struct(
            *(span[name].alias(name) for name in ("kind", "start", "end"))
        ),
    )
    redacted = identifiers.replace_spans(text, found["edits"])
    return {
        "spans": spans,
        "sanitised_text": when(found.isNull(), text).otherwise(redacted),
    }


def find_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's identifier counts by kind and redaction spans as kind:start:end."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column) -> Column:
        formatted = transform(spans, lambda s: concat_ws(":", s.kind, s.start, s.end))
        return array_join(formatted, ",")

    pii_kinds = list(identifiers.PATTERNS)
    return sanitise(corpus.read_documents(spark, data_dir)).select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in pii_kinds
        ),
        sha2(format_spans(filter_spans(*pii_kinds)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )
