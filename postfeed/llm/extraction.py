"""Main text extraction from web pages, using wrappers induced per host.

Training parses each page once, then works only with page shapes and block sizes. A host's distinct
shapes are aligned with a tree aggregation, so even a skewed host with a third of all pages is
distributed like any other, and each task holds one expression at a time.
"""

import json
from array import array
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache, partial
from itertools import batched, groupby
from operator import itemgetter
from typing import NamedTuple
from zlib import crc32

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postfeed.llm.batches import map_slices, map_values, slice_batches
from postfeed.llm.columns import IntermediateColumns, text_or_empty
from postfeed.llm.page_tokens import read_page
from postfeed.llm.slots import TEMPLATE_EVIDENCE, SlotStats, Wrapper, main_text, measure
from postfeed.llm.wrappers import build_expression, from_text, generalize, to_text
from postfeed.sources.scratch import materialize

# Number of buckets per host at each level of the merge tree.
_MERGE_LEVELS = (4096, 64, 1)
_WRAPPER_CACHE_SIZE = 256
_MERGED_SCHEMA = (
    "host string, part bigint, member_id bigint, wrapper_id bigint, wrapper string"
)
_PAGE_STATS_SCHEMA = """host string, wrapper_id bigint, opening bigint, rest bigint,
    uses array<struct<slot int, chars bigint, link_chars bigint, wins int, texts array<bigint>>>"""


class Templates(NamedTuple):
    """The page templates learned for each host."""

    wrappers: DataFrame
    """Per ``wrapper_id``: ``host``, ``wrapper``, ``regions``, ``pages``, ``fixed`` boilerplate."""
    shapes: DataFrame
    """Maps each ``shape_id`` seen in training to the ``wrapper_id`` it was merged into."""


def learn_wrappers(
    pages: DataFrame,
    max_wrapper_chars: int = 100_000,
    url: str = "url",
    html: str = "html",
) -> Templates:
    """Learn wrappers that together match all pages of each host, along with their article regions.

    Both are stored as JSON; ``str(wrappers.from_text(wrapper))`` shows the expression. Pages whose
    URL is null or has no host are ignored. When a wrapper would exceed ``max_wrapper_chars``, a new
    one is started for the host. A page whose own expression exceeds the limit shares its wrapper
    only with pages that have an identical expression.
    """
    return_type = "shape string, blocks array<array<bigint>>"
    outline = F.inline(
        F.array(map_values(_parse_outline, text_or_empty(html), return_type))
    )
    with_host = pages.filter(_host(url).isNotNull())
    outlines = materialize(with_host.select(_host(url).alias("host"), outline))
    outlines = outlines.withColumn("shape_id", F.xxhash64("host", "shape"))
    wrappers, shapes = _infer_wrappers(outlines, max_wrapper_chars)

    page_stats = materialize(
        outlines.join(shapes, "shape_id")
        .join(wrappers, ["host", "wrapper_id"])
        .select("host", "wrapper_id", "shape", "blocks", "wrapper")
        .mapInArrow(_compute_page_stats, _PAGE_STATS_SCHEMA)
    )
    boilerplate = materialize(_find_boilerplate_texts(page_stats))
    # The collected list is bounded by the number of slots in the wrapper.
    by_wrapper = (
        _aggregate_slot_stats(page_stats, boilerplate)
        .groupBy("wrapper_id")
        .agg(
            F.expr("collect_list(struct(slot, use)) AS uses"),
            F.max("use.pages").alias("pages"),
        )
    )
    # Each boilerplate text appears in most articles, so the list is at most twice a page's blocks.
    by_host = boilerplate.groupBy("host").agg(
        F.expr("to_json(sort_array(collect_list(text))) AS fixed")
    )
    regions = map_values(_compute_regions, F.struct("wrapper", "uses"), "string")
    with_regions = (
        wrappers.join(by_wrapper, "wrapper_id")
        .withColumn("regions", regions)
        .drop("uses")
    )
    return Templates(materialize(with_regions.join(by_host, "host", "left")), shapes)


def extract_main_text(
    pages: DataFrame, wrappers: Templates, url: str = "url", html: str = "html"
) -> DataFrame:
    """Add a ``text`` column with each page's article blocks, space-separated in page order.

    Character references are decoded, and whitespace within a block is collapsed. A page that is
    null, empty or has no article yields an empty string. A page with an unseen shape uses its
    host's most common wrapper. If there is none, or it does not match, a wrapper is built from that
    page alone. Ties between candidate containers go to the earlier one. Boilerplate blocks, found
    in most of the host's articles, are dropped unless they are in a table of varying data.
    """
    intermediates = IntermediateColumns(pages)
    template = intermediates.look_up(
        _wrapper_id(intermediates, wrappers, url, html), wrappers.wrappers, "wrapper_id"
    )
    inputs = F.array(
        text_or_empty(html), template["wrapper"], template["regions"], template["fixed"]
    )
    return intermediates.result(text=map_slices(_extract, inputs, "string"))


def _wrapper_id(
    intermediates: IntermediateColumns, templates: Templates, url: str, html: str
) -> Column:
    """Look up each page's wrapper ID, parsing its shape only if its host has multiple wrappers."""
    hosts = templates.wrappers.groupBy("host").agg(
        F.max(F.struct("pages", "wrapper_id"))["wrapper_id"].alias("usual"),
        (F.count("*") > 1).alias("has_several"),
    )
    host = intermediates.look_up(_host(url), hosts, "host")
    if hosts.filter("has_several").isEmpty():
        return host["usual"]
    shape = map_values(
        _parse_shape, F.when(host["has_several"], text_or_empty(html)), "string"
    )
    known_shape = intermediates.look_up(
        intermediates.let(F.xxhash64(_host(url), shape)), templates.shapes, "shape_id"
    )
    return F.coalesce(known_shape["wrapper_id"], host["usual"])


def _host(url: str) -> Column:
    host = F.regexp_extract(F.lower(url), r"^(?:[a-z]+:)?//(?:[^/?#@]*@)?([^/?#:]+)", 1)
    return F.nullif(host, F.lit(""))


def _parse_outline(html: str) -> tuple[str, list[tuple[int, int, int]]]:
    shape, blocks = read_page(html)
    return to_text(shape), [measure(block) for block in blocks]


def _parse_shape(html: str | None) -> str | None:
    return None if html is None else to_text(read_page(html)[0])


def _shape_to_expression(shape: str) -> str:
    return to_text(build_expression(json.loads(shape)))


def _infer_wrappers(outlines: DataFrame, max_chars: int) -> tuple[DataFrame, DataFrame]:
    """Return each host's wrappers and the mapping from shape ID to wrapper ID."""
    initial_wrapper = map_values(_shape_to_expression, F.col("shape"), "string").alias(
        "wrapper"
    )
    distinct_shapes = outlines.select("host", "shape_id", "shape").distinct()
    id_cols = [F.col("shape_id").alias(name) for name in ("part", "wrapper_id")]
    merged = distinct_shapes.select("host", *id_cols, initial_wrapper)
    id_mappings = []
    for num_buckets in _MERGE_LEVELS:
        level = materialize(
            merged.withColumn("part", F.pmod("part", F.lit(num_buckets)))
            .repartition("host", "part")
            # Sort so that wrappers are deterministic across clusters and task retries.
            .sortWithinPartitions("host", "part", "wrapper", "wrapper_id")
            .mapInArrow(partial(_merge_wrappers, max_chars), _MERGED_SCHEMA)
        )
        merged = level.filter("wrapper IS NOT NULL").drop("member_id")
        id_mappings.append(
            level.filter("wrapper IS NULL").select("member_id", "wrapper_id")
        )
    shapes = id_mappings.pop()
    for mapping in reversed(id_mappings):
        joined = mapping.toDF("member_id", "via").join(
            shapes.toDF("via", "wrapper_id"), "via"
        )
        shapes = joined.drop("via")
    return merged.drop("part"), materialize(shapes.toDF("shape_id", "wrapper_id"))


def _rows(batch: pa.RecordBatch) -> Iterator[tuple]:
    return zip(*(column.to_pylist() for column in batch.columns))


def _merge_wrappers(
    max_chars: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Merge each bucket's expressions, emitting wrapper rows and member-to-wrapper mapping rows."""
    id_fields = dict.fromkeys(("part", "member_id", "wrapper_id"), pa.int64())
    schema = pa.schema({"host": pa.string(), **id_fields, "wrapper": pa.string()})
    rows = (row for batch in slice_batches(batches) for row in _rows(batch))
    merged = (
        dict(zip(schema.names, key + values))
        for key, members in groupby(rows, itemgetter(0, 1))
        for values in _align_members(map(itemgetter(2, 3), members), max_chars)
    )
    return (
        pa.RecordBatch.from_pylist(chunk, schema)
        for chunk in batched(merged, _WRAPPER_CACHE_SIZE)
    )


def _align_members(
    members: Iterator[tuple[int, str]], max_chars: int
) -> Iterator[tuple]:
    """Yield (member ID, wrapper ID, wrapper) rows. A wrapper takes the ID of its first member."""
    wrapper = wrapper_id = wrapper_json = None
    for expression_json, duplicates in groupby(members, itemgetter(1)):
        first_id = target_id = next(duplicates)[0]
        if len(expression_json) > max_chars:
            yield None, first_id, expression_json
        else:
            expression = from_text(expression_json)
            merged = generalize(wrapper, expression) if wrapper else None
            if merged and len(merged_json := to_text(merged)) <= max_chars:
                wrapper, wrapper_json, target_id = merged, merged_json, wrapper_id
            else:
                if wrapper:
                    yield None, wrapper_id, wrapper_json
                wrapper = expression
                wrapper_id = first_id
                wrapper_json = expression_json
        yield first_id, target_id, None
        yield from ((member_id, target_id, None) for member_id, _ in duplicates)
    if wrapper:
        yield None, wrapper_id, wrapper_json


def _compute_page_stats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compute slot statistics for each page, with texts represented as checksums.

    ``opening`` and ``rest`` are checksums of the candidate article's first and remaining blocks.
    """
    int64, int32 = pa.int64(), pa.int32()
    slot_fields = {"slot": int32, "chars": int64, "link_chars": int64, "wins": int32}
    slot_stats_type = pa.list_(pa.struct(slot_fields | {"texts": pa.list_(int64)}))
    id_fields = dict.fromkeys(("wrapper_id", "opening", "rest"), int64)
    schema = pa.schema({"host": pa.string(), **id_fields, "uses": slot_stats_type})
    load_wrapper = lru_cache(_WRAPPER_CACHE_SIZE)(lambda text: Wrapper(from_text(text)))

    def summarize_page(
        host: str, wrapper_id: int, shape: str, blocks: list, wrapper: str
    ) -> dict:
        slots = load_wrapper(wrapper).matcher.slots_of(json.loads(shape))
        checksums = defaultdict(list)
        slot_stats = load_wrapper(wrapper).uses_on(
            slots, [block[:2] for block in blocks]
        )
        article = array("q")
        for slot, (_, _, checksum) in zip(slots, blocks):
            checksums[slot].append(checksum)
            if slot_stats[slot].wins:
                article.append(checksum)
        slot_rows = [
            (i, stats.chars, stats.link_chars, stats.wins, checksums[i])
            for i, stats in slot_stats.items()
        ]
        values = (
            host,
            wrapper_id,
            crc32(article[:1]),
            crc32(article[1:] or article),
            slot_rows,
        )
        return dict(zip(schema.names, values))

    for batch in slice_batches(batches):
        yield pa.RecordBatch.from_pylist(
            [summarize_page(*page) for page in _rows(batch)], schema
        )


def _find_boilerplate_texts(page_stats: DataFrame) -> DataFrame:
    """Find each ``text`` that appears in significantly more than half of a ``host``'s articles.

    Articles are deduplicated first: copies under a different headline and revisions under the same
    headline count as one.
    """
    articles = (
        page_stats.filter("size(uses) > 0")
        .groupBy("host", "rest")
        .agg(
            F.expr(
                "max(struct(opening, array_distinct(flatten(uses.texts)) AS texts)) AS page"
            )
        )
        .groupBy("host", "page.opening")
        .agg(F.max("page.texts").alias("texts"))
    )
    # Append a null sentinel to every article, so its count is the host's total number of articles.
    texts = articles.selectExpr(
        "host", "explode(array_append(texts, bigint(NULL))) AS text"
    )
    has_min_support = F.col("count") >= TEMPLATE_EVIDENCE
    counts = materialize(texts.groupBy("host", "text").count().filter(has_min_support))
    totals = counts.filter("text IS NULL").selectExpr("host", "count AS total")
    is_boilerplate = (
        "text IS NOT NULL AND count >= least(total, total / 2 + sqrt(total))"
    )
    return counts.join(totals, "host").filter(is_boilerplate).select("host", "text")


def _aggregate_slot_stats(page_stats: DataFrame, boilerplate: DataFrame) -> DataFrame:
    """Aggregate the blocks of all pages into a ``use`` struct per ``wrapper_id`` and ``slot``."""

    def sum_once_per_page(value: Column) -> Column:
        return F.sum(F.when(F.col("place") == 0, value))

    slots = page_stats.select("host", "wrapper_id", F.inline("uses"))
    blocks = slots.withColumn("whole", F.xxhash64("texts")).select(
        "*", F.posexplode(F.array_distinct("texts")).alias("place", "text")
    )
    flagged = blocks.join(
        boilerplate.withColumn("is_fixed", F.lit(True)), ["host", "text"], "left"
    )
    num_content_texts = F.approx_count_distinct(
        F.when(F.isnull("is_fixed"), F.col("text")), 0.1
    )
    stats = F.struct(
        sum_once_per_page(F.lit(1)).alias("pages"),
        *[
            sum_once_per_page(F.col(name)).alias(name)
            for name in ("chars", "link_chars", "wins")
        ],
        F.approx_count_distinct("whole", 0.1).alias("distinct"),
        F.approx_count_distinct("text", 0.1).alias("distinct_blocks"),
        (num_content_texts / F.count("*")).alias("variety"),
    )
    return flagged.groupBy("wrapper_id", "slot").agg(stats.alias("use"))


def _compute_regions(row: dict) -> str:
    slot_stats = {entry["slot"]: SlotStats(**entry["use"]) for entry in row["uses"]}
    return json.dumps(Wrapper(from_text(row["wrapper"])).regions(slot_stats))


def _extract(parts: Iterator[pa.ListArray]) -> Iterator[pa.Array]:
    load_wrapper = lru_cache(_WRAPPER_CACHE_SIZE)(lambda text: Wrapper(from_text(text)))

    def extract_page(
        html: str,
        wrapper: str | None,
        regions: str | None,
        boilerplate_json: str | None,
    ) -> str:
        (shape, blocks), boilerplate = read_page(html), set(
            json.loads(boilerplate_json or "[]")
        )
        slots = load_wrapper(wrapper).matcher.slots_of(shape) if wrapper else None
        if slots is not None:
            return main_text(json.loads(regions), slots, blocks, boilerplate)
        fallback = Wrapper(build_expression(shape))
        slots, metrics = fallback.matcher.slots_of(shape), [
            measure(block) for block in blocks
        ]
        slot_stats = fallback.uses_on(slots, [block[:2] for block in metrics])
        content_slots = {
            slot
            for slot, (_, _, checksum) in zip(slots, metrics)
            if checksum not in boilerplate
        }
        slot_stats = {
            slot: stats._replace(variety=float(slot in content_slots))
            for slot, stats in slot_stats.items()
        }
        return main_text(fallback.regions(slot_stats), slots, blocks, boilerplate)

    for batch in parts:
        yield pa.array([extract_page(*page) for page in batch.to_pylist()])
