"""Main text extraction from web pages by wrapper induction.

Each host's pages are incrementally aligned into one tree, the wrapper, by simple tree matching
(Yang, "Identifying Syntactic Differences Between Two Programs", 1991). Text that is constant at a
wrapper node is template text. The other nodes are slots, which are scored across all pages to
select the one that contains the article.

Large hosts are hash-partitioned into cohorts, solely to distribute the work. The cohort wrappers
are merged into one, and slot statistics are aggregated over the whole host. Each page is parsed
once, and its text is shuffled once.
"""

import json
from collections import Counter, defaultdict
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache
from itertools import chain, groupby, tee
from operator import itemgetter

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tracklake.functions.keys import hash_bucket
from tracklake.llm import outlines
from tracklake.llm.arrays import split_by_size
from tracklake.llm.articles import Page
from tracklake.llm.dom import Node, parse
from tracklake.llm.furniture import remove_boilerplate
from tracklake.llm.sequences import max_weight_alignment
from tracklake.operators.joins import repartition_for_fanout, lookup_join
from tracklake.scratch import IterationState, broadcast_if_small, materialize, staged

HOST_PATTERN = r"^\s*(?:[a-z][a-z0-9+.-]*:)?(?://)?(?:[^/?#@]*@)?([^/?#:\s]*)"
TEMPLATE_TEXT_THRESHOLD = 0.8
# Articles quote each other, so a paragraph in a run needs this many pages to count as template.
PARAGRAPH_EVIDENCE = 8
# Limits memory use without affecting results: evicted matches are recomputed.
MATCH_CACHE_SIZE = 1 << 16
BATCH_BYTES = 4 << 20
BATCH_ROWS = 64
MERGE_FAN_IN = 48
SHAPES_SCHEMA = "host string, cohort int, shape binary"
SLOTS_SCHEMA = "host string, number long, parent long, path long, label string"
COUNTS_SCHEMA = "host string, number long, repeats boolean, pages long, blocks long, held map<string,long>"
VOTES_SCHEMA = "host string, number long, worth double"

Alignment = list[tuple["Slot", "Alignment"]]
Rows = Iterator[dict]


def extract_text(
    pages: DataFrame,
    *,
    id_column: str = "page_id",
    url: str = "url",
    html: str = "html",
    cohort_pages: int = 48,
) -> DataFrame:
    """Return each page's id, url and main ``text``, with one article block per line.

    Null and empty pages produce empty text. Duplicate pages each get an output row but count once
    during induction. A page with no host, or the only page of its host, is extracted using its own
    markup alone. Ties go to the first slot. Other columns are ignored, and empty input produces an
    empty result.
    """
    rows = pages.select(
        F.col(id_column).alias("id"),
        F.col(url).alias("url"),
        F.coalesce(F.regexp_extract(F.lower(url), HOST_PATTERN, 1), F.lit("")).alias(
            "host"
        ),
        F.coalesce(F.col(html).cast("binary"), F.lit(b"")).alias("html"),
    )
    hosts = rows.groupBy("host").agg(
        F.expr(f"ceil(count(*) / {cohort_pages}) AS cohorts")
    )
    large_hosts = materialize(hosts.where("cohorts > 1"))
    cohort = hash_bucket("id", "url", "html", slots=F.coalesce("cohorts", F.lit(1)))
    with_cohort_counts = lookup_join(
        rows, broadcast_if_small(large_hosts), ["host"], "left"
    )
    parsed = _parse_pages(with_cohort_counts.withColumn("cohort", cohort))
    parsed = materialize(parsed.withColumn("row", F.monotonically_increasing_id()))

    extraction_input = parsed.select("host", "cohort", "id", "url", "markup", "texts")
    if max_cohorts := large_hosts.where("host != ''").agg(F.max("cohorts")).first()[0]:
        large_host_pages = parsed.where("cohorts > 1 AND host != ''")
        paths = large_host_pages.select(
            "host", "cohort", F.explode("paths").alias("path")
        )
        paths = materialize(paths.distinct())
        extraction_input = _with_slots(
            extraction_input,
            paths,
            _build_host_slots(large_host_pages, paths, max_cohorts),
        )
    schema = rows.selectExpr("id", "url", "'' AS text").schema.toNullable()
    return _apply_per_cohort(extraction_input, _extract_cohort_texts, schema).toDF(
        id_column, url, "text"
    )


def extract_main_texts(pages: list[str]) -> list[str]:
    """Induce a wrapper from one host's pages and return the article text of each page."""
    return _extract_articles([remove_boilerplate(parse(page)) for page in pages])


class Slot:
    """A wrapper node with text statistics from the pages aligned to it."""

    def __init__(self, label: tuple) -> None:
        self.label = label
        self.children: list[Slot] = []
        self.pages = self.blocks = self.distinct_texts = 0
        self.repeats = False
        # Page counts keyed by text digest. Texts too rare to be template text may be omitted.
        self.pages_with_text: Counter[str] = Counter()

    @property
    def shape(self) -> tuple:
        return self.label, tuple(child.shape for child in self.children)

    @property
    def is_run(self) -> bool:
        """Whether a page can have multiple distinct blocks in this slot, such as paragraphs."""
        return self.blocks > self.pages

    def is_template(self, text: str) -> bool:
        """Return whether ``text`` occurs in this slot on enough pages to be template text."""
        varies = self.blocks < self.pages * self.distinct_texts
        min_pages = PARAGRAPH_EVIDENCE if varies and self.is_run else 2
        page_count = (
            self.pages_with_text[outlines.digest(text)] if self.pages_with_text else 0
        )
        return page_count >= max(min_pages, TEMPLATE_TEXT_THRESHOLD * self.pages)

    def absorb(self, node: Node) -> Alignment:
        """Align each run of the node's children to a slot, adding new slots for unmatched runs."""
        return self._grow(node, match_trees(self, node)[1])

    def _grow(self, node: Node, matches: dict[int, tuple]) -> Alignment:
        alignment, children, next_slot_idx = [], [], 0
        for run_idx, (child, *_) in enumerate(node.runs):
            slot_idx, child_matches = matches.get(run_idx, (None, {}))
            if slot_idx is None:
                children.append(Slot(child.label))
            else:
                children += self.children[next_slot_idx : slot_idx + 1]
                next_slot_idx = slot_idx + 1
            alignment.append((children[-1], children[-1]._grow(child, child_matches)))
        self.children = children + self.children[next_slot_idx:]
        return alignment


def match_trees(slot: Slot, node: Node) -> tuple[int, dict[int, tuple]]:
    """Find the maximum simple tree matching, preserving labels, parents and sibling order.

    Returns the number of matched node pairs and a mapping from run index to (slot index, child
    matches). Sibling lists are matched in full, and results are reused for runs of the same shape.
    """
    if slot.label != node.label:
        return 0, {}
    if not slot.children or not node.runs:
        return 1, {}
    shape_to_id, by_label = {}, defaultdict(dict)
    shape_ids = [
        shape_to_id.setdefault(run[0].shape, len(shape_to_id)) for run in node.runs
    ]
    for shape_id, run in zip(shape_ids, node.runs):
        by_label[run[0].label][shape_id] = run[0]

    @lru_cache(maxsize=MATCH_CACHE_SIZE)
    def match_child(slot_idx: int, child: Node) -> tuple[int, dict[int, tuple]]:
        return match_trees(slot.children[slot_idx], child)

    def score_shapes(slot_idx: int) -> dict[int, int]:
        candidates = by_label[slot.children[slot_idx].label]
        return {
            shape_id: match_child(slot_idx, child)[0]
            for shape_id, child in candidates.items()
        }

    slot_indices = [
        slot_idx
        for slot_idx, child in enumerate(slot.children)
        if child.label in by_label
    ]
    size, matches = 1, {}
    for slot_idx, run_idx in max_weight_alignment(
        slot_indices, shape_ids, score_shapes
    ):
        child_size, child_matches = match_child(
            slot_idx, by_label[slot.children[slot_idx].label][shape_ids[run_idx]]
        )
        size, matches[run_idx] = size + child_size, (slot_idx, child_matches)
    return size, matches


def _extract_articles(trees: list[Node]) -> list[str]:
    """Extract the articles of a host whose pages are all in memory."""
    seen = set()
    for tree in _align_trees(trees, _induce_wrapper(trees)):
        blocks = outlines.get_text_blocks(tree)
        if (content := tuple(block.text for block in blocks)) not in seen:
            seen.add(content)
            _update_slot_stats(blocks)
    pages = [Page(tree) for tree in trees]
    slot_scores = _score_slots(pages)
    return ["\n".join(page.article(slot_scores)) for page in pages]


def _induce_wrapper(trees: list[Node]) -> Slot:
    """Build a wrapper with a slot for every run of every tree."""
    wrapper = Slot(trees[0].label)
    for tree in {tree.shape: tree for tree in trees}.values():
        wrapper.absorb(tree)
    return wrapper


def _align_trees(trees: Iterable[Node], wrapper: Slot) -> Iterator[Node]:
    """Yield each tree with slots assigned. A wrapper induced from these trees gains no slots."""
    alignments = {}
    for tree in trees:
        if tree.shape not in alignments:
            alignments[tree.shape] = wrapper.absorb(tree)
        _assign_slots(tree, wrapper, alignments[tree.shape])
        yield tree


def _assign_slots(node: Node, slot: Slot, alignment: Alignment) -> None:
    node.slot = slot
    for run, (child_slot, child_alignment) in zip(node.runs, alignment):
        child_slot.repeats |= len(run) > 1
        for child in run:
            _assign_slots(child, child_slot, child_alignment)


def _update_slot_stats(blocks: list[Node]) -> None:
    digests_by_slot = defaultdict(set)
    for block in blocks:
        digests_by_slot[block.slot].add(outlines.digest(block.text))
    for slot, digests in digests_by_slot.items():
        slot.pages += 1
        slot.blocks += len(digests)
        slot.pages_with_text.update(digests)
        slot.distinct_texts = len(slot.pages_with_text)


def _score_slots(pages: Iterable[Page]) -> Counter:
    """Score each slot by summing its highest container weight from each page."""
    slot_scores = Counter()
    for page in pages:
        sorted_containers = sorted(page.masses.items(), key=itemgetter(1))
        slot_scores.update(
            {container[-1].slot: weight for container, weight in sorted_containers}
        )
    return slot_scores


def _parse_pages(rows: DataFrame) -> DataFrame:
    """Parse each page and replace the ``html`` column with its serialized outline."""
    fields = (
        rows.drop("html").schema.fields
        + StructType.fromDDL(outlines.OUTLINE_SCHEMA).fields
    )
    schema = StructType(fields).toNullable()
    arrow_schema = to_arrow_schema(schema)

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in split_by_size(
                batch, pc.binary_length(batch["html"]), BATCH_BYTES
            ):
                pages = chunk.to_pylist()
                for page in pages:
                    tree = parse(page.pop("html").decode(errors="replace"))
                    page.update(outlines.store(remove_boilerplate(tree)))
                yield pa.RecordBatch.from_pylist(pages, arrow_schema)

    return rows.mapInArrow(parse_batches, schema)


def _build_host_slots(
    pages: DataFrame, paths: DataFrame, max_cohorts: int
) -> DataFrame:
    """Return the slots of each host's merged wrapper, with counts and scores over all its pages."""
    cohort = hash_bucket("shape", slots=F.col("cohorts")).alias("cohort")
    shapes = pages.select("host", cohort, "shape").distinct()
    while max_cohorts > 1:
        shapes = _apply_per_cohort(
            shapes, _merge_cohort, StructType.fromDDL(SHAPES_SCHEMA)
        )
        max_cohorts = -(-max_cohorts // MERGE_FAN_IN)
    state = IterationState()
    slot_key = ["host", "number"]
    slots = state.advance(
        _apply_per_cohort(shapes, _list_slots, StructType.fromDDL(SLOTS_SCHEMA))
    )

    count_input = _with_slots(_flag_duplicate_pages(pages), paths, slots)
    with staged(
        _apply_per_cohort(
            count_input, _emit_slot_counts, StructType.fromDDL(COUNTS_SCHEMA)
        )
    ) as counts:
        slots = state.advance(
            slots.join(_aggregate_slot_counts(counts, slot_key), slot_key, "left")
        )

    score_input = _with_slots(
        pages.select("host", "cohort", *outlines.OUTLINE_COLUMNS), paths, slots
    )
    cohort_scores = _apply_per_cohort(
        score_input, _emit_slot_scores, StructType.fromDDL(VOTES_SCHEMA)
    )
    # Sum as decimals so that the result does not depend on aggregation order.
    slot_scores = cohort_scores.groupBy(slot_key).agg(
        F.expr("double(sum(CAST(worth AS decimal(38, 12)))) AS worth")
    )
    return state.advance(slots.join(slot_scores, slot_key, "left"))


def _flag_duplicate_pages(pages: DataFrame) -> DataFrame:
    """Return page outlines with ``is_copy`` set on all but one page per host and text content."""
    first_row = F.min_by(
        "row", F.struct(F.xxhash64(*outlines.OUTLINE_COLUMNS), "row")
    ).alias("first")
    content_groups = pages.groupBy("host", "content").agg(
        first_row, F.count("*").alias("copies")
    )
    duplicates = broadcast_if_small(materialize(content_groups.where("copies > 1")))
    joined = lookup_join(pages, duplicates, ["host", "content"], "left")
    is_copy = "(row != first) IS TRUE AS is_copy"
    return joined.selectExpr("host", "cohort", *outlines.OUTLINE_COLUMNS, is_copy)


def _aggregate_slot_counts(counts: DataFrame, slot_key: list[str]) -> DataFrame:
    """Aggregate cohort counts into one row per slot, including its candidate template texts."""
    agg_exprs = (
        "bool_or(repeats) AS repeats",
        "sum(pages) AS pages",
        "sum(blocks) AS blocks",
    )
    totals = counts.groupBy(slot_key).agg(*map(F.expr, agg_exprs))
    exploded = counts.select(*slot_key, F.explode("held").alias("text", "n"))
    text_counts = exploded.groupBy(*slot_key, "text").agg(F.sum("n").alias("n"))
    is_frequent = (F.col("n") > 1) & (
        F.col("n") >= TEMPLATE_TEXT_THRESHOLD * F.col("pages")
    )
    frequent = F.map_from_entries(
        F.collect_list(F.when(is_frequent, F.struct("text", "n")))
    )
    by_slot = lookup_join(
        text_counts, totals.select(*slot_key, "pages"), slot_key
    ).groupBy(slot_key)
    text_stats = by_slot.agg(
        F.count("*").alias("distinct_texts"), frequent.alias("frequent")
    )
    return totals.join(text_stats, slot_key, "left")


def _with_slots(pages: DataFrame, paths: DataFrame, slots: DataFrame) -> DataFrame:
    """Union each cohort's pages with one ``slot`` row per host slot that they could match."""
    slot_json = F.to_json(F.struct(*slots.drop("host", "path").columns)).alias("slot")
    slot_rows = lookup_join(paths, slots, ["host", "path"]).select(
        "host", "cohort", "number", slot_json
    )
    return slot_rows.unionByName(pages, allowMissingColumns=True)


def _apply_per_cohort(
    rows: DataFrame, func: Callable[[str, int, Rows], Rows], schema: StructType
) -> DataFrame:
    """Stream each cohort's rows through ``func``, sorted by all columns so slot rows come first."""
    arrow_schema = to_arrow_schema(schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        chunks = (
            b.slice(start, BATCH_ROWS)
            for b in batches
            for start in range(0, len(b), BATCH_ROWS)
        )
        input_rows = (row for chunk in chunks for row in chunk.to_pylist())
        cohorts = groupby(input_rows, itemgetter("host", "cohort"))
        results = (
            result for key, cohort_rows in cohorts for result in func(*key, cohort_rows)
        )
        while batch := [result for _, result in zip(range(BATCH_ROWS), results)]:
            yield pa.RecordBatch.from_pylist(batch, arrow_schema)

    order = [F.col(name).asc_nulls_last() for name in rows.columns]
    return (
        repartition_for_fanout(rows, "host", "cohort")
        .sortWithinPartitions(order)
        .mapInArrow(process_partition, schema)
    )


class _Cohort:
    """One cohort of a large host. ``pages`` yields (row, tree) pairs aligned to its wrapper."""

    def __init__(self, rows: Rows) -> None:
        self.slots: dict[int, Slot] = {}
        self.worth = Counter()
        while (row := next(rows))["slot"]:
            self._add_slot(json.loads(row["slot"]))
        rows, pages = tee(chain([row], rows))
        trees = map(outlines.load_tree, pages)
        self.pages = zip(rows, _align_trees(trees, self.slots[0]))

    def _add_slot(self, record: dict) -> None:
        tag, names = json.loads(record["label"])
        slot = self.slots[record["number"]] = Slot((tag, tuple(names)))
        if "parent" in record:
            self.slots[record["parent"]].children.append(slot)
        slot.pages, slot.blocks = record.get("pages", 0), record.get("blocks", 0)
        slot.distinct_texts = record.get("distinct_texts", 0)
        slot.repeats = record.get("repeats", False)
        slot.pages_with_text.update(record.get("frequent"))
        self.worth[slot] = record.get("worth", 0)


def _merge_shapes(rows: Rows) -> Slot:
    shapes = dict.fromkeys(row["shape"] for row in rows)
    return _induce_wrapper([outlines.load_shape(shape) for shape in shapes])


def _merge_cohort(host: str, cohort: int, rows: Rows) -> Rows:
    shape = outlines.encode(_merge_shapes(rows).shape)
    yield {"host": host, "cohort": cohort // MERGE_FAN_IN, "shape": shape}


def _list_slots(host: str, cohort: int, rows: Rows) -> Rows:
    """Yield one row per slot of the merged wrapper, numbered in breadth-first order."""
    queue = [(_merge_shapes(rows), None, 0)]
    for slot_id, (slot, parent_id, parent_path) in enumerate(queue):
        path, label = outlines.hash_label_path(parent_path, slot.label), json.dumps(
            slot.label
        )
        yield {
            "host": host,
            "number": slot_id,
            "parent": parent_id,
            "path": path,
            "label": label,
        }
        queue += [(child, slot_id, path) for child in slot.children]


def _emit_slot_counts(host: str, cohort: int, rows: Rows) -> Rows:
    cohort_data = _Cohort(rows)
    for row, tree in cohort_data.pages:
        if not row["is_copy"]:
            _update_slot_stats(outlines.get_text_blocks(tree))
    for slot_id, slot in cohort_data.slots.items():
        counts = {"repeats": slot.repeats, "pages": slot.pages, "blocks": slot.blocks}
        yield {
            "host": host,
            "number": slot_id,
            "held": list(slot.pages_with_text.items()),
        } | counts


def _emit_slot_scores(host: str, cohort: int, rows: Rows) -> Rows:
    cohort_data = _Cohort(rows)
    slot_scores = _score_slots(Page(tree) for _, tree in cohort_data.pages)
    for slot_id, slot in cohort_data.slots.items():
        if slot in slot_scores:
            yield {"host": host, "number": slot_id, "worth": slot_scores[slot]}


def _extract_cohort_texts(host: str, cohort: int, rows: Rows) -> Rows:
    first_row = next(rows)
    rows = chain([first_row], rows)
    if first_row.get("slot"):
        cohort_data = _Cohort(rows)
        for row, tree in cohort_data.pages:
            yield row | {"text": "\n".join(Page(tree).article(cohort_data.worth))}
        return
    for pages in [list(rows)] if host else ([row] for row in rows):
        texts = _extract_articles([outlines.load_tree(page) for page in pages])
        yield from (page | {"text": text} for page, text in zip(pages, texts))
