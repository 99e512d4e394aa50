"""Infer each host's HTML template from all of its pages.

Tokens that a template emits together have the same count on every page. Tokens with the same occurrence vector
therefore form an equivalence class, and the frequent, ordered and properly nested classes make up the template (Arasu
and Garcia-Molina, "Extracting Structured Data from Web Pages", 2003).

Vectors are never materialized and a host's pages are never collected in one place. Each vector is identified by the XOR
of the hashes of its non-zero entries, which each task partially aggregates before the shuffle.
"""

from collections import defaultdict
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfmark.llm import batches
from shelfmark.llm.html_pages import KIND_BITS, START, TEXT, Page
from shelfmark.workspace import stage

# Broadcast per-host lookup tables up to this many entries in total (about 30 MB); otherwise use a shuffle join.
BROADCAST_ENTRIES = 500_000

# Repeated text in a role that also holds other text may be coincidental, unless it co-occurs with markup on at least
# this many pages.
_SIGNIFICANCE_THRESHOLD = 8
# Minimum fraction of a class's pages that must agree on its token order and parent.
_MIN_AGREEMENT = 0.9
_TOKENS_SCHEMA = "tokens array<bigint>, roles array<bigint>, chars array<int>"
_OCCURRENCES_SCHEMA = (
    "sightings array<struct<class_id: bigint, order: bigint, parent_class: bigint>>"
)


def with_host(pages: DataFrame) -> DataFrame:
    """Add or replace the ``host`` column with the lowercase host of ``url``, or null if it has none."""
    host = F.regexp_extract(
        F.lower("url"), r"^\s*(?:[a-z][a-z0-9+.-]*:)?//(?:[^/?#]*@)?([^/?#:]+)", 1
    )
    return pages.withColumn("host", F.nullif(host, F.lit("")))


def infer_templates(
    pages: DataFrame, min_pages: int = 3, min_share: float = 0.05
) -> DataFrame:
    """Return (host, entries), with one entry (token, class_id, parent_class, is_record, slot_chars) per template token.

    A class must occur on at least ``min_pages`` pages and ``min_share`` of its host's pages, which bounds a template at
    the token count of 1 / ``min_share`` average pages. A *record* is a multi-element class that repeats within a page,
    such as a user comment. ``slot_chars`` is the length of an element's distinct text, averaged per page. Pages are
    deduplicated by host and token sequence, and pages without a host are ignored.
    """
    pages_with_host = with_host(pages.select("url", "html")).where("host is not null")
    tokenised = batches.with_arrow_columns(
        pages_with_host, F.col("html"), _tokenise, _TOKENS_SCHEMA
    )
    tokenised = stage(tokenised.select("host", "tokens", "roles", "chars").distinct())
    classes = stage(_equivalence_classes(tokenised, min_pages, min_share))

    members = classes.select(
        "host", "class_id", F.size("members").alias("size"), F.inline("members")
    )
    candidates = _collect_entries_per_host(members, "token", "class_id", "size")
    occurrences = apply_per_host(
        tokenised.select("host", "tokens"),
        "tokens",
        candidates,
        sight_classes,
        _OCCURRENCES_SCHEMA,
    )
    counts = (
        occurrences.select("host", F.inline("sightings"))
        .groupBy("host", "class_id", "order", "parent_class")
        .count()
    )
    valid_classes = classes.join(counts, ["host", "class_id"]).where(
        F.col("count") >= _MIN_AGREEMENT * F.col("support")
    )
    entries = valid_classes.select(
        "host", "class_id", "parent_class", "is_record", F.inline("members")
    )
    return _collect_entries_per_host(
        entries, "token", "class_id", "parent_class", "is_record", "slot_chars"
    )


def apply_per_host(
    pages: DataFrame, column: str, lookup_df: DataFrame, func: Callable, schema: str
) -> DataFrame:
    """Add a column computed per page as ``func(column value, the host's lookup entries keyed by token)``.

    A small lookup table is broadcast. Otherwise the pages are shuffled, and adaptive execution splits skewed hosts.
    """
    if (lookup_df.agg(F.sum(F.size("entries"))).first()[0] or 0) <= BROADCAST_ENTRIES:
        lookup_df = F.broadcast(lookup_df)

    def process_batch(rows: pa.StructArray) -> list[list]:
        results, entries_by_host = [], {}
        for i, (value, host) in enumerate(
            zip(rows.field(column).to_pylist(), rows.field("host").to_pylist())
        ):
            if host not in entries_by_host:
                entries_by_host[host] = {
                    entry["token"]: entry
                    for entry in rows.field("entries")[i].as_py() or []
                }
            results.append(func(value, entries_by_host[host]))
        return [results]

    joined = pages.join(lookup_df, "host", "left")
    return batches.with_arrow_columns(
        joined, F.struct(column, "host", "entries"), process_batch, schema
    ).drop("entries")


def sight_classes(tokens: list[int], candidates: dict[int, dict]) -> list[dict]:
    """Return the valid classes on a page, each with a hash of its token order and its parent class (0 for none).

    A class is ordered if its tokens always repeat in the same sequence. It is properly nested if each repetition ends
    before the next token of any enclosing class.
    """
    sequence = [
        (candidates[token]["class_id"], token)
        for token in tokens
        if token in candidates
    ]
    orders = dict(_iter_class_orders(sequence, candidates))
    open_classes, parents = [0], defaultdict(set)
    for class_id, token in sequence:
        if class_id not in orders:
            continue
        if token == orders[class_id][0]:
            parents[class_id].add(open_classes[-1])
            open_classes.append(class_id)
        while open_classes[-1] != class_id:
            del orders[open_classes.pop()]
        if token == orders[class_id][-1]:
            open_classes.pop()
    return [
        {
            "class_id": class_id,
            "order": hash(tuple(order)),
            "parent_class": min(parents[class_id]),
        }
        for class_id, order in orders.items()
        if len(parents[class_id]) == 1
    ]


def _iter_class_orders(
    sequence: list[tuple[int, int]], candidates: dict[int, dict]
) -> Iterator[tuple[int, list[int]]]:
    tokens_by_class = defaultdict(list)
    for class_id, token in sequence:
        tokens_by_class[class_id].append(token)
    for class_id, class_tokens in tokens_by_class.items():
        size = candidates[class_tokens[0]]["size"]
        if class_tokens == class_tokens[:size] * (len(class_tokens) // size):
            yield class_id, class_tokens[:size]


def _tokenise(markups: pa.Array) -> list[list]:
    page_tokens = [Page(markup or "").tokens for markup in markups.to_pylist()]
    return [
        [[token[field_index] for token in tokens] for tokens in page_tokens]
        for field_index in range(3)
    ]


def _occurrence_vectors(tokenised: DataFrame) -> DataFrame:
    """Aggregate occurrence statistics by (host, role, token).

    Returns the vector hash (class_id), page count (support), maximum count per page (most) and non-link length (chars).
    """
    # Sorting makes a token's occurrences within a page contiguous, so they can be counted without a shuffle.
    sorted_tokens = F.sort_array(F.arrays_zip("tokens", "roles", "chars")).alias(
        "sorted"
    )
    run_offsets = F.expr(
        "filter(sequence(0, size(sorted)), i -> not get(sorted, i - 1).tokens <=> get(sorted, i).tokens)"
    )
    runs = "transform(slice(edges, 2, size(edges)), (end, i) -> struct(sorted[edges[i]] as first, end - edges[i] as n))"
    return (
        tokenised.select("host", F.xxhash64("tokens").alias("page"), sorted_tokens)
        .withColumn("edges", run_offsets)
        .select("host", "page", F.inline(F.expr(runs)))
        .groupBy(
            "host",
            F.col("first.roles").alias("role"),
            F.col("first.tokens").alias("token"),
        )
        .agg(
            F.bit_xor(F.xxhash64("page", "n")).alias("class_id"),
            F.count("*").alias("support"),
            F.max("n").alias("most"),
            F.max("first.chars").alias("chars"),
        )
    )


def _equivalence_classes(
    tokenised: DataFrame, min_pages: int, min_share: float
) -> DataFrame:
    """Return (host, class_id, support, is_record, members) for the frequent classes that contain markup."""
    token_stats = _occurrence_vectors(tokenised)
    page_counts = stage(tokenised.groupBy("host").count())
    is_frequent = F.col("support") >= F.greatest(
        F.lit(min_pages), min_share * F.col("count")
    )
    role_stats = (
        token_stats.join(page_counts, "host")
        .groupBy("host", "role")
        .agg(
            F.collect_list(
                F.when(is_frequent, F.struct("token", "class_id", "support", "most"))
            ).alias("frequent"),
            (F.sum("chars") / F.max("support")).alias("slot_chars"),
        )
    )
    classes = (
        role_stats.select("host", "role", "slot_chars", F.inline("frequent"))
        .groupBy("host", "class_id", "support", "most")
        .agg(
            F.collect_list(F.struct("token", "role", "slot_chars")).alias("members"),
            F.collect_list(
                F.when(F.col("token").bitwiseAND(KIND_BITS) == START, F.col("role"))
            ).alias("elements"),
        )
        .where(F.size("elements") > 0)
    )
    members = F.filter(
        "members",
        lambda member: (member["token"].bitwiseAND(KIND_BITS) != TEXT)
        | (F.col("support") >= _SIGNIFICANCE_THRESHOLD)
        | F.array_contains("elements", member["role"]),
    )
    is_record = (F.col("most") > 1) & (F.size("elements") >= 3)
    return classes.select(
        "host",
        "class_id",
        "support",
        is_record.alias("is_record"),
        members.alias("members"),
    )


def _collect_entries_per_host(df: DataFrame, *fields: str) -> DataFrame:
    return stage(
        df.groupBy("host").agg(F.collect_list(F.struct(*fields)).alias("entries"))
    )
