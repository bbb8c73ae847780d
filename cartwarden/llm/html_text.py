"""Main text extraction for web pages, based on detecting content repeated across the pages of a host.

A suffix array over a host's concatenated token streams finds every long token run that occurs on multiple pages.
Blocks covered by such runs are boilerplate unless their template slot usually holds unique text, since an article may
quote a common phrase or be published twice. Unique runs locate the article. Boilerplate that repetition cannot
detect, such as reader comments or the menu of a single-page host, is removed when the markup identifies it.

Large hosts are split into shards, each with its own suffix array. Shards exchange per-run page counts, and template
slot statistics are aggregated across all shards. Every page is therefore compared with its entire host, and the
result is independent of the number of shards.
"""

from collections import Counter
from collections.abc import Iterable, Iterator, Mapping, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from xxhash import xxh3_128_digest

from cartwarden.functions.expressions import ColumnOrName, as_column, alias_columns
from cartwarden.llm.arrays import (
    to_binary_array,
    mark_window_coverage,
    assign_dense_ids,
    read_uint64_windows,
    flatten_bytes,
    flatten_lists,
    to_list_array,
    mix64,
    lengths_to_offsets,
    offsets_to_segment_ids,
    run_starts_to_offsets,
    mark_run_starts,
    slice_batches,
    sorted_unique_per_segment,
)
from cartwarden.llm.corpus import (
    materialize_with_cleanup,
    repartition_without_coalescing,
    staged,
    text_or_empty,
)
from cartwarden.llm.html_blocks import Block, Element, Page, read_page
from cartwarden.llm.suffix_sort import build_suffix_array
from cartwarden.llm.words import split_words
from cartwarden.operators.dedup import first_per_key
from cartwarden.operators.joins import lookup_join, union_all

MIN_RUN = 6
SHARD_BYTES = 2 << 20

_MAJORITY_THRESHOLD = 0.8
_MARKUP_OVERRIDE_THRESHOLD = 5

# Hosts are processed in batches of similar size so that only one batch uses disk at a time. Batches consist of whole
# hash buckets, so only the bucket sizes are collected to the driver, regardless of the number of hosts.
_HOST_BATCHES = 3
_HOST_BUCKETS = 256

# A page's token stream, plus each block's first token index, word count, slot and whether it is a content candidate.
_OUTLINE_SCHEMA = pa.schema(
    {
        "tokens": pa.string(),
        "firsts": pa.list_(pa.int32()),
        "sizes": pa.list_(pa.int32()),
        "slots": pa.list_(pa.int64()),
        "unmarked": pa.list_(pa.bool_()),
    }
)
_RUN_COUNTS_SCHEMA = (
    "host string, sender long, shard long, heads binary, tails binary, pages array<int>"
)
_COVERAGE_SCHEMA = "layout binary, repeated array<int>, pervasive array<int>"


class _ClassifiedBlock(NamedTuple):
    place: int
    block: Block
    unique_words: int
    is_boilerplate: bool


def url_host(url: ColumnOrName = "url") -> Column:
    """Return the lowercase host of a URL without ``www.``, or an empty string if there is none."""
    host = F.regexp_extract(
        F.lower(as_column(url)),
        r"^\s*(?:(?:[a-z][a-z0-9+.-]*:)?//)?(?:[^/?#@]*@)?([^/?#:\s]*)",
        1,
    )
    return F.coalesce(F.regexp_replace(host, r"^www\.|\.$", ""), F.lit(""))


def _pack_codes(codes: np.ndarray, max_width: int) -> tuple[np.ndarray, int]:
    """Bit-pack each sliding window of up to ``max_width`` codes into an int64. Return the keys and the width used."""
    bits = max(1, int(codes.max()).bit_length())
    keys = codes.astype(np.int64)
    width = max(1, min(max_width, 63 // bits))
    for shift in range(1, width):
        keys <<= bits
        keys[:-shift] |= codes[shift:]
    return keys, width


def count_pages_per_run(
    tokens: np.ndarray, offsets: np.ndarray, page_ids: np.ndarray, min_run: int
) -> np.ndarray:
    """For each token position, count the distinct pages containing the run of ``min_run`` tokens starting there."""
    # A unique separator after each page prevents matches from crossing page boundaries.
    stream = np.insert(tokens, offsets[1:], -1 - np.arange(len(page_ids)))
    token_page_ids = page_ids[offsets_to_segment_ids(offsets + np.arange(len(offsets)))]
    # Sorting by several tokens at once resolves most suffixes in the first pass.
    keys, width = _pack_codes(stream + len(page_ids), min_run)
    run_ids = build_suffix_array(keys, min_run - width + 1).ranks().astype(np.int64)
    run_page_keys = np.sort(run_ids * len(page_ids) + token_page_ids)
    return np.bincount(run_page_keys[mark_run_starts(run_page_keys)] // len(page_ids))[
        run_ids
    ][stream >= 0]


def extract_host_texts(htmls: list[str], min_run: int = MIN_RUN) -> list[str]:
    """Return the main text of each page of a single host. In-memory equivalent of :func:`extract_main_text`."""
    pages = list(map(read_page, htmls))
    if not any(page.blocks for page in pages):
        return [""] * len(pages)
    outlines = _build_outline_table(pages)
    repeated, pervasive = _compute_coverage(outlines, min_run)
    grades = _grade_slots(outlines, flatten_lists(repeated)[0])
    page_signals = zip(pages, repeated.to_pylist(), pervasive.to_pylist(), strict=True)
    return [
        _select_main_text(_classify_blocks(*signals, grades))
        for signals in page_signals
    ]


def _build_outline(
    page: Page,
) -> tuple[str, list[int], list[int], list[int], list[bool]]:
    return (
        " ".join(page.tokens),
        [block.first_token for block in page.blocks],
        [block.n_words for block in page.blocks],
        [block.box.slot for block in page.blocks],
        [block.box.furniture is None and not block.is_link for block in page.blocks],
    )


def _build_outline_table(pages: Iterable[Page]) -> pa.Table:
    return pa.table(
        list(map(list, zip(*map(_build_outline, pages), strict=True))),
        schema=_OUTLINE_SCHEMA,
    )


def _hash_tokens(tokens: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each token: the sum of its 8-byte chunks, each mixed with the remaining byte count."""
    data, offsets = flatten_bytes(tokens)
    chunk_offsets = lengths_to_offsets(np.maximum(1, (np.diff(offsets) + 7) // 8))
    token_ids = offsets_to_segment_ids(chunk_offsets)
    starts = (offsets - 8 * chunk_offsets)[token_ids] + 8 * np.arange(len(token_ids))
    remaining = offsets[1:][token_ids] - starts
    values = read_uint64_windows(data, padding=1)[starts].astype(np.uint64) >> (
        8 * np.maximum(0, 8 - remaining)
    ).view(np.uint64)
    return np.add.reduceat(mix64(values ^ mix64(remaining)), chunk_offsets[:-1])


def _hash_runs(
    token_hashes: np.ndarray, offsets: np.ndarray, min_run: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start position and 64-bit hash of every run of ``min_run`` tokens within a single page."""
    ends = np.repeat(offsets[1:], np.diff(offsets))
    starts = np.flatnonzero(np.arange(len(ends)) + min_run <= ends)
    hashes = np.zeros(len(ends), np.uint64)
    for shift in range(min_run):
        # Rehash at each position so that the run hash depends on token order.
        token_hashes = mix64(token_hashes[1:]) if shift else token_hashes
        hashes[: len(token_hashes)] += token_hashes
    return starts, hashes[starts].view(np.int64)


def _compute_coverage(
    outlines: pa.Table,
    min_run: int,
    cross_shard_counts: pa.Table | None = None,
    host_pages: int | None = None,
) -> tuple[pa.Array, pa.Array]:
    """Return two word counts per block: words in runs found on multiple pages, and on most of the host's pages.

    For a shard, ``cross_shard_counts`` holds each run's page count in the other shards, and ``host_pages`` is the
    host's total number of distinct pages.
    """
    # Count identical pages once, or duplicates would mark each other as boilerplate.
    streams = outlines["tokens"].combine_chunks()
    tokens = split_words(streams)
    page_ids = assign_dense_ids(streams)
    support = count_pages_per_run(tokens.codes, tokens.offsets, page_ids, min_run)
    if cross_shard_counts:
        starts, hashes = _hash_runs(
            _hash_tokens(tokens.vocabulary)[tokens.codes], tokens.offsets, min_run
        )
        runs = _decode_shard_messages(cross_shard_counts)
        page_counts = flatten_lists(cross_shard_counts["pages"])[0]
        run_indices = (
            pc.index_in(hashes, pa.array(runs)).fill_null(len(runs)).to_numpy()
        )
        support[starts] += np.append(page_counts, 0)[run_indices]
    block_starts, block_offsets = flatten_lists(outlines["firsts"])
    block_starts = tokens.offsets[offsets_to_segment_ids(block_offsets)] + block_starts
    block_ends = block_starts + flatten_lists(outlines["sizes"])[0]

    def count_covered_words(min_pages: float) -> pa.Array:
        prefix_sums = lengths_to_offsets(
            mark_window_coverage(support >= min_pages, min_run)
        )
        return to_list_array(
            (prefix_sums[block_ends] - prefix_sums[block_starts]).astype(np.int32),
            block_offsets,
        )

    majority_pages = _MAJORITY_THRESHOLD * (host_pages or page_ids.max() + 1)
    return count_covered_words(2), count_covered_words(
        max(_MARKUP_OVERRIDE_THRESHOLD, majority_pages)
    )


def _grade_slots(outlines: pa.Table, repeated: np.ndarray) -> dict[int, int]:
    """Grade each slot: 1 if its text is usually repeated, 2 if that holds with high confidence, and 0 otherwise.

    The slot with the most unique text is always graded 0. Ties go to the slot that appears earliest on a page.
    """
    sizes, offsets = flatten_lists(outlines["sizes"])
    slots, slot_indices = np.unique(
        flatten_lists(outlines["slots"])[0], return_inverse=True
    )
    repeated_ratio = np.bincount(slot_indices, repeated) / np.bincount(
        slot_indices, sizes
    )
    high_confidence = (repeated_ratio >= _MAJORITY_THRESHOLD) & (
        np.bincount(slot_indices) >= 2 * _MARKUP_OVERRIDE_THRESHOLD
    )
    grades = np.where(high_confidence, 2, repeated_ratio >= 0.5)
    unique_words = np.bincount(
        slot_indices, (sizes - repeated) * flatten_lists(outlines["unmarked"])[0]
    )
    first_positions = np.full(len(slots), len(sizes))
    np.minimum.at(
        first_positions,
        slot_indices,
        np.arange(len(sizes)) - offsets[offsets_to_segment_ids(offsets)],
    )
    grades[np.lexsort((slots, first_positions, -unique_words))[0]] = 0
    return dict(zip(slots.tolist(), grades.tolist(), strict=True))


def _classify_blocks(
    page: Page,
    repeated: Sequence[int],
    pervasive: Sequence[int],
    grades: Mapping[int, int],
) -> list[_ClassifiedBlock]:
    """Flag boilerplate blocks. Inside an article element, only grade 2 slots count as part of the template."""
    classified = []
    for position, (block, n_repeated, n_pervasive) in enumerate(
        zip(page.blocks, repeated, pervasive, strict=True)
    ):
        in_template = grades.get(block.box.slot, 0) >= (2 if block.box.article else 1)
        is_boilerplate = (
            n_pervasive >= _MAJORITY_THRESHOLD * block.n_words
            or in_template
            and 2 * n_repeated >= block.n_words
        )
        classified.append(
            _ClassifiedBlock(
                position, block, block.n_words - n_repeated, is_boilerplate
            )
        )
    return classified


def _select_main_text(page: list[_ClassifiedBlock]) -> str:
    candidates = _drop_boilerplate_elements(page)
    # An article element that is repeated in full is a duplicate article rather than template text.
    retained = [item for item in candidates if not item.is_boilerplate]
    retained = retained or [item for item in candidates if item.block.box.article]
    content_blocks = [
        item for item in retained if not item.block.is_link or item.block.box.article
    ]
    if not content_blocks:
        return ""
    title = next((item for item in content_blocks if item.block.box.name == "h1"), None)
    container = _find_content_container(content_blocks, title)
    container_range = range(container.first, container.end)
    return "\n".join(
        item.block.text
        for item in content_blocks
        if item.place in container_range or item is title
    )


def _drop_boilerplate_elements(page: list[_ClassifiedBlock]) -> list[_ClassifiedBlock]:
    """Drop blocks in elements marked up as boilerplate, unless the element wraps the title and most of the page."""
    word_offsets = lengths_to_offsets([item.block.n_words for item in page])
    wrappers = {
        element
        for item in page
        if item.block.box.name == "h1"
        and (element := item.block.box.furniture)
        and not item.is_boilerplate
        and word_offsets[element.end] - word_offsets[element.first]
        >= _MAJORITY_THRESHOLD * word_offsets[-1]
    }
    return [
        item
        for item in page
        if item.block.box.furniture is None or item.block.box.furniture in wrappers
    ]


def _find_content_container(
    content_blocks: list[_ClassifiedBlock], title: _ClassifiedBlock | None
) -> Element:
    """Return the article element, or else the smallest element enclosing the title and the main content slot."""
    if title and title.block.box.article:
        return title.block.box.article
    article_scores: Counter[Element | None] = Counter()
    slot_scores: Counter[int] = Counter()
    for item in content_blocks:
        article_scores[item.block.box.article] += item.unique_words + 1
        slot_scores[item.block.box.slot] += item.unique_words + 1
    article = max(filter(None, article_scores), key=article_scores.get, default=None)
    if (
        article
        and article_scores[article]
        >= (1 - _MAJORITY_THRESHOLD) * article_scores.total()
    ):
        return article

    main_slot = max(slot_scores, key=slot_scores.get)
    main_blocks = [
        item
        for item in content_blocks
        if item.block.box.slot == main_slot or item is title
    ]
    container = main_blocks[0].block.box.parent or main_blocks[0].block.box
    while container.end <= main_blocks[-1].place:
        container = container.parent
    return container


def _read_outlines(hosted: DataFrame) -> DataFrame:
    """Return the outline of each row. Rows with the same ``layout`` hash share their host, tokens and block bounds.

    Each task emits a layout's ``tokens`` only once, so that heavily duplicated pages do not skew one shard.
    """

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[bytes] = set()
        for batch in slice_batches(batches, "html"):
            rows = []
            for host, page, html in zip(*batch.to_pydict().values(), strict=True):
                tokens, block_starts, sizes, *block_attrs = _build_outline(
                    read_page(html)
                )
                layout = xxh3_128_digest(
                    f"{host}/{block_starts}{sizes}{tokens}".encode()
                )
                rows.append(
                    (
                        host,
                        page,
                        layout,
                        None if layout in seen else tokens,
                        block_starts,
                        sizes,
                        *block_attrs,
                    )
                )
                seen.add(layout)
            yield pa.record_batch(
                list(map(list, zip(*rows, strict=True))), schema=schema
            )

    schema = pa.schema(
        [
            ("host", pa.string()),
            ("page", pa.binary()),
            ("layout", pa.binary()),
            *_OUTLINE_SCHEMA,
        ]
    )
    return hosted.select("host", "page", "html").mapInArrow(
        parse_batches, from_arrow_schema(schema)
    )


def _build_shard_messages(
    source_shard: pa.Table, shards: np.ndarray, runs: np.ndarray, pages: np.ndarray
) -> pa.Table:
    """Build one message row from ``source_shard`` to each target in ``shards``, with its run hashes and page counts."""
    # Downcast because NumPy sorts small integer types in linear time.
    order = np.argsort(
        shards.astype(np.min_scalar_type(shards.max(initial=0))), kind="stable"
    )
    bounds = run_starts_to_offsets(mark_run_starts(shards[order]))
    # The high bytes of sorted hashes repeat, so storing them separately improves shuffle compression.
    run_bytes = runs[order].astype("<i8").view(np.uint8).reshape(-1, 8)
    return pa.table(
        {
            "host": pa.repeat(source_shard["host"][0], len(bounds) - 1),
            "sender": pa.repeat(source_shard["shard"][0], len(bounds) - 1),
            "shard": shards[order[bounds[:-1]]],
            "heads": to_binary_array(run_bytes[:, 7], bounds),
            "tails": to_binary_array(run_bytes[:, :7].ravel(), 7 * bounds),
            "pages": to_list_array(pages[order].astype(np.int32), bounds),
        }
    )


def _decode_shard_messages(messages: pa.Table) -> np.ndarray:
    """Decode the run hashes from rows built by :func:`_build_shard_messages`."""
    high_bytes, low_bytes = (
        flatten_bytes(messages[column].combine_chunks())[0]
        for column in ("heads", "tails")
    )
    return np.column_stack([low_bytes.reshape(-1, 7), high_bytes]).ravel().view("<i8")


def _count_cross_shard_runs(
    shards: GroupedData, min_run: int, pass_index: int, turns: int
) -> DataFrame:
    """For each ``host`` and ``shard``, return the runs also found in other shards and their page counts there.

    Runs are hash-partitioned across shards to balance the aggregation. The hash also assigns each run to one of
    ``turns`` passes, and only the runs in ``pass_index`` are processed.
    """

    def count_local_runs(shard: pa.Table) -> pa.Table:
        tokens = pc.ascii_split_whitespace(shard["tokens"].unique())
        offsets = tokens.offsets.to_numpy()
        starts, hashes = _hash_runs(_hash_tokens(tokens.flatten()), offsets, min_run)
        in_pass = (hashes >> 48) % turns == pass_index
        page_runs, _ = sorted_unique_per_segment(
            hashes[in_pass], np.searchsorted(starts[in_pass], offsets)
        )
        runs, page_counts = np.unique(page_runs, return_counts=True)
        return _build_shard_messages(
            shard, runs % shard["shards"][0].as_py(), runs, page_counts
        )

    def merge_counts(messages: pa.Table) -> pa.Table:
        runs, (page_counts, offsets) = _decode_shard_messages(messages), flatten_lists(
            messages["pages"]
        )
        run_ids = assign_dense_ids(runs)
        senders = messages["sender"].to_numpy()[offsets_to_segment_ids(offsets)]
        other_counts = np.bincount(run_ids, page_counts)[run_ids] - page_counts
        return _build_shard_messages(
            messages,
            *(values[other_counts > 0] for values in (senders, runs, other_counts)),
        )

    return (
        shards.applyInArrow(count_local_runs, _RUN_COUNTS_SCHEMA)
        .groupBy("host", "shard")
        .applyInArrow(merge_counts, _RUN_COUNTS_SCHEMA)
    )


def _group_by_shard(df: DataFrame) -> GroupedData:
    return repartition_without_coalescing(df, "host", "shard").groupBy("host", "shard")


def _compute_block_stats(
    hosted: DataFrame, turns: int, min_run: int, shard_bytes: int
) -> DataFrame:
    """Return each row's block ``sizes``, ``slots``, ``unmarked`` flags and :func:`_compute_coverage` counts."""
    outlines = staged(_read_outlines(hosted), "outlines", compact=True)
    streams = outlines.where("tokens IS NOT NULL").select(
        "host", "layout", "tokens", "firsts", "sizes"
    )
    # Applying a minimum size per page also caps the number of pages in a shard.
    shard_count_expr = f"ceil(sum(greatest(octet_length(tokens), 500)) / {shard_bytes})"
    host_sizes = streams.groupBy("host").agg(
        *alias_columns(
            shards=shard_count_expr, host_pages="count(DISTINCT xxhash64(tokens))"
        )
    )
    large_hosts = staged(host_sizes.where("shards > 1"), "large-hosts")
    sharded = lookup_join(streams, large_hosts, "host", "inner")
    shards = _group_by_shard(
        sharded.withColumn("shard", F.expr("pmod(xxhash64(tokens), shards)"))
    )
    # Leave the last pass unstaged so that it shares one token shuffle with the suffix array step.
    *earlier_passes, last_pass = (
        _count_cross_shard_runs(shards, min_run, pass_index, turns)
        for pass_index in range(turns)
    )
    cross_shard_counts = union_all(
        [*(staged(runs, "runs-elsewhere") for runs in earlier_passes), last_pass]
    )

    def compute_shard_coverage(shard: pa.Table, other_counts: pa.Table) -> pa.Table:
        repeated, pervasive = _compute_coverage(
            shard, min_run, other_counts, shard["host_pages"][0].as_py()
        )
        return pa.table(
            {"layout": shard["layout"], "repeated": repeated, "pervasive": pervasive}
        )

    def compute_host_coverage(host: pa.Table) -> pa.Table:
        repeated, pervasive = _compute_coverage(host, min_run)
        return pa.table(
            {"layout": host["layout"], "repeated": repeated, "pervasive": pervasive}
        )

    large_host_coverage = shards.cogroup(
        _group_by_shard(cross_shard_counts)
    ).applyInArrow(compute_shard_coverage, _COVERAGE_SCHEMA)
    small_host_coverage = (
        lookup_join(streams, large_hosts, "host", "left_anti")
        .groupBy("host")
        .applyInArrow(compute_host_coverage, _COVERAGE_SCHEMA)
    )
    return lookup_join(
        outlines.drop("tokens", "firsts"),
        large_host_coverage.union(small_host_coverage).distinct(),
        "layout",
    ).drop("layout")


def _split_into_host_batches(hosted: DataFrame) -> list[tuple[DataFrame, int]]:
    """Assign whole hosts to batches of similar size. Return each batch with its number of cross-shard counting passes.

    A batch needs a single pass unless a very large host pushes it well over the target size.
    """
    bucket = F.pmod(F.xxhash64("host"), F.lit(_HOST_BUCKETS))
    bucket_sizes = Counter(
        dict(hosted.groupBy(bucket).agg(F.sum(F.octet_length("html") + 1)).collect())
    )
    batches: list[Counter[int]] = [Counter() for _ in range(_HOST_BATCHES)]
    for bucket_id, size in bucket_sizes.most_common():
        min(batches, key=Counter.total)[bucket_id] = size
    return [
        (
            hosted.where(bucket.isin(*batch)),
            max(1, round(_HOST_BATCHES * batch.total() / bucket_sizes.total())),
        )
        for batch in batches
        if batch
    ] or [(hosted, 1)]


def _find_template_slots(block_stats: DataFrame) -> DataFrame:
    """Return each ``host`` and ``slot`` with a ``grade`` above 0, using the same rules as :func:`_grade_slots`."""
    blocks = block_stats.selectExpr(
        "host",
        "posexplode(arrays_zip(slots, sizes, repeated, unmarked)) AS (place, block)",
    )
    slot_stats = blocks.groupBy("host", *alias_columns(slot="block.slots")).agg(
        *alias_columns(
            share="sum(block.repeated) / sum(block.sizes)",
            blocks="count(*)",
            own_words="sum(IF(block.unmarked, block.sizes - block.repeated, 0))",
            highest="min(place)",
        )
    )
    slot_stats = staged(slot_stats, "slots")
    main_slots = first_per_key(
        slot_stats, ["host"], [F.desc("own_words"), "highest", "slot"]
    ).select("host", "slot")
    high_confidence = (F.col("share") >= _MAJORITY_THRESHOLD) & (
        F.col("blocks") >= 2 * _MARKUP_OVERRIDE_THRESHOLD
    )
    template_slots = slot_stats.where("share >= 0.5").join(
        main_slots, ["host", "slot"], "left_anti"
    )
    return template_slots.select(
        "host", "slot", *alias_columns(grade=F.when(high_confidence, 2).otherwise(1))
    )


def _compute_boilerplate_signals(
    hosted: DataFrame, min_run: int, shard_bytes: int
) -> DataFrame:
    """Return the host-level signals that :func:`_classify_blocks` needs for each distinct ``page``."""
    steps = (
        partial(_compute_block_stats, batch, n_passes, min_run, shard_bytes)
        for batch, n_passes in _split_into_host_batches(hosted)
    )
    block_stats = union_all(
        materialize_with_cleanup(hosted, "coverage", step) for step in steps
    )
    page_slots = block_stats.selectExpr(
        "host", "page", "explode(array_distinct(slots)) AS slot"
    )
    graded_slots = lookup_join(
        page_slots,
        staged(_find_template_slots(block_stats), "template-slots"),
        ["host", "slot"],
        "inner",
    )
    grades = graded_slots.groupBy("page").agg(
        *alias_columns(grades="map_from_entries(collect_set(struct(slot, grade)))")
    )
    return (
        block_stats.select("page", "repeated", "pervasive")
        .dropDuplicates(["page"])
        .join(grades, "page", "left")
    )


def extract_main_text(
    pages: DataFrame, min_run: int = MIN_RUN, shard_bytes: int = SHARD_BYTES
) -> DataFrame:
    """Return ``page_id``, ``url`` and the main ``text`` of each row's ``html``, with one line per block.

    ``min_run`` is the minimum length of a repeat in tokens. Each task holds about ``shard_bytes`` of text at a time.
    Null or empty HTML yields empty text. Pages without a host are treated as one host. Identical pages count once
    when detecting repeats, but each gets an output row. Empty input yields no rows, and other columns are dropped.
    """
    hosted = pages.select(
        "page_id",
        "url",
        *alias_columns(host=url_host(), html=F.make_valid_utf8(text_or_empty("html"))),
    )
    hosted = hosted.withColumn(
        "page", F.expr("unhex(sha2(concat(host, '/', html), 256))")
    )
    signals = materialize_with_cleanup(
        pages,
        "evidence",
        lambda: _compute_boilerplate_signals(hosted, min_run, shard_bytes),
    )

    def extract_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "html"):
            rows = zip(
                *batch.select(["html", "repeated", "pervasive", "grades"])
                .to_pydict()
                .values(),
                strict=True,
            )
            texts = [
                _select_main_text(
                    _classify_blocks(read_page(html), *coverage, dict(grades or ()))
                )
                for html, *coverage, grades in rows
            ]
            yield batch.select(["page_id", "url"]).append_column(
                "text", pa.array(texts, pa.string())
            )

    schema = hosted.selectExpr("page_id", "url", "html AS text").schema
    return (
        lookup_join(hosted, signals, "page")
        .drop("host", "page")
        .mapInArrow(extract_batches, schema)
    )
