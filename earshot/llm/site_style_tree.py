"""Main text extraction (boilerplate removal) for web pages using a site style tree.

Based on Yi, Liu and Li, "Eliminating Noisy Information in Web Pages for Data Mining", KDD 2003. A
host's pages are merged into one tree, with each node identified by its path from the root. Layout
and text repeated across many pages are treated as boilerplate, and the parts that vary as content.
The tree is a DataFrame built with grouped aggregations, so no task ever loads an entire host.
"""

from __future__ import annotations

from collections.abc import Iterator
from statistics import fmean

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType
from xxhash import xxh3_64_intdigest

from earshot.llm.dom import ARTICLE, BESIDE_ARTICLE, FURNITURE, PLAIN, parse_page
from earshot.llm.joins import salted_join
from earshot.llm.texts import rebatch_by_bytes, sanitize_text
from earshot.sources.staging import stage, staging_scope

ATTENUATION = 0.9

# Entropy cannot distinguish comments or rotating ads from an article, and is weak on small sites.
# To compensate, each role has a text weight and a prior, in pseudo-pages of unique content.
_ROLE_WEIGHTS = {PLAIN: 1.0, ARTICLE: 1.0, BESIDE_ARTICLE: 0.2, FURNITURE: 0.1}
_ROLE_PRIOR_PAGES = {PLAIN: 0.25, ARTICLE: 4.0, BESIDE_ARTICLE: 0.25, FURNITURE: 0.25}

_BATCH_BYTES = 1 << 20
_HOST_PATTERN = r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*://|//)?(?:[^/?#@]*@)?([^/?#:\s]*)"
_PARSED_PAGE_SCHEMA = (
    "page_id bigint, url string, layout bigint, wording bigint, styles array<bigint>,"
    " branches array<struct<node:bigint,parent:int,role:int>>,"
    " blocks array<struct<branch:int,text:string,linked:int>>"
)


def extract_main_text(pages: DataFrame, *, min_importance: float = 0.25) -> DataFrame:
    """Return each page's ``page_id``, ``url`` and the main ``text`` extracted from its ``html``.

    Branches scoring below ``min_importance`` (from 0 to 1) are pruned. In the remaining blocks,
    character references are decoded and whitespace is collapsed; the blocks are then joined with
    newlines in document order. Pages of a host with identical text are deduplicated for scoring.

    Null HTML is treated as empty, and a page with no main text yields an empty string. Pages
    without a host share no template. Each input row produces one output row, including duplicates
    and rows with a null ID. Empty input returns an empty result. Other columns are ignored.
    """
    parsed = _parse_pages(pages)
    with staging_scope() as scope:
        outlines = stage(_build_outlines(parsed))
        tree = stage(_build_style_tree(outlines))
        layouts = scope.keep(
            stage(_flag_content_branches(outlines, tree, min_importance))
        )
        page_keys = scope.keep(stage(outlines.select("layout", "page_id")))
    flagged = salted_join(
        parsed.drop("branches"), layouts, "layout", ["page_id"], like=page_keys
    )
    text_sql = (
        r"array_join(filter(blocks, block -> kept[block.branch]).text, '\n') AS text"
    )
    return flagged.selectExpr("page_id", "url", text_sql)


def _parse_pages(pages: DataFrame) -> DataFrame:
    schema = to_arrow_schema(StructType.fromDDL(_PARSED_PAGE_SCHEMA))

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_bytes(batches, _BATCH_BYTES, "html"):
            rows = [_page_row(**page) for page in batch.to_pylist()]
            yield pa.RecordBatch.from_pylist(rows, schema)

    host = F.lower(F.regexp_extract("url", _HOST_PATTERN, 1)).alias("host")
    url = F.make_valid_utf8("url").alias("url")
    input_df = pages.select(
        pages["page_id"].cast("bigint"), url, host, sanitize_text("html")
    )
    return input_df.mapInArrow(parse_batches, _PARSED_PAGE_SCHEMA)


def _page_row(
    page_id: int | None, url: str | None, host: str | None, html: str
) -> dict:
    """Parse a page into a row with host-scoped node IDs and hashes of its layout and text."""
    page = parse_page(html)
    branches = [(_hash(host or html), -1, page.branches[0].role)]
    for branch in page.branches[1:]:
        parent_index = branch.parent.number
        branches.append(
            (_hash(branch.step, branches[parent_index][0]), parent_index, branch.role)
        )
    content_texts = [
        text for index, text, _ in page.blocks if branches[index][2] != FURNITURE
    ]
    return {
        "page_id": page_id,
        "url": url,
        "layout": _hash(repr(branches)),
        "wording": _hash("\n".join(content_texts), branches[0][0]),
        "styles": [_hash(" ".join(branch.style)) for branch in page.branches],
        "branches": branches,
        "blocks": page.blocks,
    }


def _hash(text: str, seed: int = 0) -> int:
    return xxh3_64_intdigest(text.encode(), seed) >> 1


def _build_outlines(parsed: DataFrame) -> DataFrame:
    """Replace each block's text with its hash and length."""
    block_stats = """transform(blocks, block -> named_struct(
        'node', branches[block.branch].node,
        'content', xxhash64(block.text),
        'n_chars', length(block.text),
        'linked', block.linked))"""
    return parsed.selectExpr(
        "* EXCEPT (url, blocks)", f"array_distinct({block_stats}) AS blocks"
    )


def _build_style_tree(outlines: DataFrame) -> DataFrame:
    """Compute page and style counts and ``presentation`` and ``content`` importance per ``node``.

    Entropies use the node's page count as the logarithm base. Presentation importance is the
    entropy of the node's styles. A block that appears on ``n`` pages has entropy ``log n``, and
    content importance is 1 minus the character-weighted mean of the block entropies.
    """
    representative = F.expr("min(struct(layout, styles, branches, blocks)) AS page")
    unique_pages = stage(
        outlines.groupBy("wording").agg(representative).select("page.*")
    )

    styles = unique_pages.selectExpr(
        "inline(arrays_zip(branches.node, styles)) AS (node, style)"
    )
    style_counts = styles.groupBy("node", "style").count()
    presentation_stats = style_counts.groupBy("node").agg(
        F.expr("sum(count) AS n_pages"),
        F.expr("count(*) AS n_styles"),
        F.expr("sum(count * ln(count)) / sum(count) AS style_sameness"),
    )
    blocks = unique_pages.selectExpr("inline(blocks)")
    block_stats = blocks.groupBy("node", "content").agg(
        F.expr("count(*) AS count"),
        F.expr("sum(n_chars) AS n_chars"),
        F.expr("sum(linked) AS linked"),
    )
    content_stats = block_stats.groupBy("node").agg(
        F.expr("sum(n_chars * ln(count)) / sum(n_chars) AS content_sameness"),
        F.expr("sum(linked) / sum(n_chars) AS link_share"),
        F.expr("sum(n_chars) AS n_chars"),
    )
    return presentation_stats.join(content_stats, "node", "left").selectExpr(
        "node",
        "n_pages",
        "n_styles",
        "link_share",
        "n_chars / n_pages AS chars_per_page",
        "1 - style_sameness / ln(greatest(n_pages, 2)) AS presentation",
        "1 - content_sameness / ln(greatest(n_pages, 2)) AS content",
    )


def _flag_content_branches(
    outlines: DataFrame, tree: DataFrame, min_importance: float
) -> DataFrame:
    """Return each distinct ``layout`` with a ``kept`` mask of branches whose text is retained."""
    layouts = stage(outlines.select("layout", "branches").dropDuplicates(["layout"]))
    branches = layouts.selectExpr("layout", "posexplode(branches)").select(
        "layout", "pos", "col.*"
    )
    branch_stats = salted_join(branches, tree, "node", ["layout"])
    sorted_nodes = F.sort_array(
        F.collect_list(F.struct("pos", "parent", "role", *tree.columns[1:]))
    )

    def prune_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep_masks = [
                _prune(nodes.as_py(), min_importance) for nodes in batch["nodes"]
            ]
            yield pa.record_batch({"layout": batch["layout"], "kept": keep_masks})

    nodes_by_layout = branch_stats.groupBy("layout").agg(sorted_nodes.alias("nodes"))
    return nodes_by_layout.mapInArrow(
        prune_batches, "layout bigint, kept array<boolean>"
    )


def _prune(nodes: list[dict], min_importance: float) -> list[bool]:
    """Return a mask of the nodes whose own text is important and not inside a noisy branch.

    A branch's composite importance is a weighted average of its presentation importance and that of
    its contents; more styles give presentation more weight. A branch below ``min_importance`` is
    noisy (e.g. static text with a date), unless it contains that fraction of the important text.
    """
    text_scores = [_text_importance(node) for node in nodes]
    is_important = [
        score is not None and score >= min_importance for score in text_scores
    ]
    weights = [
        node["chars_per_page"] if flag else 0 for flag, node in zip(is_important, nodes)
    ]
    child_scores = [[] for _ in nodes]
    composite_scores = list(text_scores)
    for i, node in reversed(list(enumerate(nodes))):
        if child_scores[i]:
            scores = child_scores[i] + [text_scores[i]] * (text_scores[i] is not None)
            decay = ATTENUATION ** node["n_styles"]
            composite_scores[i] = (1 - decay) * node["presentation"] + decay * fmean(
                scores
            )
        if i and composite_scores[i] is not None:
            child_scores[node["parent"]].append(composite_scores[i])
            weights[node["parent"]] += weights[i]

    is_retained = [True]
    for node, importance, weight in list(zip(nodes, composite_scores, weights))[1:]:
        is_content = (
            importance or 0
        ) >= min_importance or weight >= min_importance * weights[0]
        is_retained.append(is_retained[node["parent"]] and is_content)
    return [
        retained and important for retained, important in zip(is_retained, is_important)
    ]


def _text_importance(node: dict) -> float | None:
    if node["content"] is None:
        return None
    prior = _ROLE_PRIOR_PAGES[node["role"]]
    n_other_pages = node["n_pages"] - 1
    smoothed_score = (prior + n_other_pages * max(node["content"], 0)) / (
        prior + n_other_pages
    )
    non_link_ratio = 1 if node["role"] == ARTICLE else 1 - node["link_share"]
    return smoothed_score * non_link_ratio * _ROLE_WEIGHTS[node["role"]]
