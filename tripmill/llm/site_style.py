"""Main text extraction from web pages using site style trees (Yi, Liu and Li, 2003).

A host's pages are merged into one tree, where each node represents the same layout element across
pages. Boilerplate has similar style and content on every page, while the main text varies in both,
so entropy separates them without prior knowledge of the template.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from tripmill.llm.arrays import Ragged, to_list_array, to_python_objects
from tripmill.llm.batches import map_texts, make_text_udf
from tripmill.llm.documents import KEY, KEY_SCHEMA, join_results, document_key, utf8
from tripmill.llm.layout import Page
from tripmill.operators.joins import salted_join
from tripmill.sources.scratch import materialize

_NODE_KEY = ["site", "path"]
_HOST_PATTERN = r"^\s*(?:(?:[a-z][a-z0-9+.-]*:)?//)?(?:[^/?#@]*@)?([^/?#:\s]*)"
_NODE_RECORD = np.dtype(
    [("path", "u8"), ("style", "u8"), ("n_chars", "u8"), ("prior", "f8")]
)
_BLOCK_RECORD = np.dtype([("path", "u8"), ("content", "u8"), ("n_chars", "u8")])
_OUTLINE_SCHEMA = (
    f"{KEY_SCHEMA}, site long, edition long, "
    "nodes array<struct<path long, style long, n_chars long, prior double>>, "
    "blocks array<struct<path long, content long, n_chars long>>"
)
# Weights of the importance score. The base weight keeps fully repeated nodes rankable.
_BASE_WEIGHT = 0.1
_PRESENTATION_WEIGHT = 0.15
_CONTENT_WEIGHT = 0.75
_OUTSIDE_ARTICLE_PRIOR = 0.5


def extract_main_text(
    pages: DataFrame,
    min_importance: float = 0.7,
    *,
    id_col: str = "page_id",
    url_col: str = "url",
    html_col: str = "html",
) -> DataFrame:
    """Add a `text` column with the blocks of each page's important nodes, joined by blank lines.

    A node is pruned if its importance is below `min_importance` times that of the site's main
    node. Entropy is unreliable for small sites, reader comments and rotating ads, so importance is
    weighted by a page-level prior: zero for nodes that the markup identifies as boilerplate, and
    reduced for link lists and nodes outside the page's article.

    Character references are decoded, and whitespace within a block is collapsed to one space. Null
    or empty HTML yields an empty text. A page without a host is treated as its own site. Duplicate
    pages within a site are counted once, but every copy gets the extracted text.
    """
    key = document_key(id_col, url_col, html_col)
    html = utf8(html_col)
    host = F.nullif(
        F.regexp_extract(F.lower(url_col), _HOST_PATTERN, 1), F.lit("")
    ).cast("binary")
    site_hash = F.xxhash64(F.coalesce(host, html))
    html_hash = F.xxhash64(html)
    keyed_pages = pages.select(
        *key, site_hash.alias("site"), html_hash.alias("edition"), html.alias("text")
    )
    outlines = materialize(
        map_texts(keyed_pages, _extract_outlines, _OUTLINE_SCHEMA), "page-outlines"
    )

    tree = materialize(
        _build_style_tree(outlines.dropDuplicates(["site", "edition"])), "style-tree"
    )
    page_nodes = (
        outlines.select(*KEY, "site", F.inline("nodes"))
        .filter((F.col("n_chars") > 0) & (F.col("prior") > 0))
        .select(*KEY, *_NODE_KEY, "prior")
    )
    kept_paths = (
        salted_join(
            page_nodes, _filter_important_nodes(tree, min_importance), _NODE_KEY
        )
        .filter(F.col("importance") * F.col("prior") >= F.col("threshold"))
        .groupBy(KEY)
        .agg(F.collect_set("path").alias("paths"))
    )
    pages, result_col = join_results(pages, key, materialize(kept_paths, "kept-nodes"))
    prune_udf = make_text_udf(pages.sparkSession, _prune_pages, "string")
    return pages.withColumn("text", prune_udf(html, F.col(result_col)["paths"])).drop(
        result_col
    )


def _filter_important_nodes(tree: DataFrame, min_importance: float) -> DataFrame:
    """Keep nodes whose `importance` meets their site's `threshold`. Priors only lower the score."""
    weighted_importance = F.col("importance") * F.col("prior")
    main_importance = F.max(
        F.struct(
            weighted_importance * F.col("n_chars"),
            weighted_importance.alias("importance"),
        )
    )["importance"]
    thresholds = tree.groupBy("site").agg(
        (main_importance * min_importance).alias("threshold")
    )
    thresholds = materialize(thresholds, "site-thresholds")
    nodes = salted_join(tree.select(*_NODE_KEY, "importance"), thresholds, ["site"])
    return materialize(
        nodes.filter(F.col("importance") >= F.col("threshold")), "important-nodes"
    )


def _build_style_tree(outlines: DataFrame) -> DataFrame:
    """Return each site's nodes with their `importance` (0 to 1), text length and mean prior.

    Pages are merged by counting, so map-side aggregation handles hosts of any size. Entropies are
    normalized by the log of the site's page count. The presentation score rises with the variety of
    a node's styles. The content score falls as its blocks repeat across pages, weighted by length.
    """
    styles = (
        outlines.select("site", F.inline("nodes"))
        .groupBy(*_NODE_KEY, "style")
        .agg(
            F.count("*").alias("pages"),
            F.sum("n_chars").alias("n_chars"),
            F.sum(F.col("n_chars") * F.col("prior")).alias("prior_chars"),
        )
    )
    n_pages = F.col("pages")
    n_chars = F.col("n_chars")
    nodes = styles.groupBy(_NODE_KEY).agg(
        (F.ln(F.sum(n_pages)) - F.sum(n_pages * F.ln(n_pages)) / F.sum(n_pages)).alias(
            "style_entropy"
        ),
        F.sum(n_pages).alias("pages"),
        F.sum(n_chars).alias("n_chars"),
        F.try_divide(F.sum("prior_chars"), F.sum(n_chars)).alias("prior"),
    )
    block_entropies = (
        outlines.select("site", F.inline("blocks"))
        .groupBy(*_NODE_KEY, "content")
        .agg(F.count("*").alias("pages"), F.sum(n_chars).alias("n_chars"))
        .groupBy(_NODE_KEY)
        .agg((F.sum(n_chars * F.ln(n_pages)) / F.sum(n_chars)).alias("block_entropy"))
    )
    nodes = materialize(nodes.join(block_entropies, _NODE_KEY, "left"), "style-nodes")
    roots = nodes.filter(F.col("path") == 0).select(
        "site", F.ln(n_pages).alias("most_entropy")
    )

    def normalize_entropy(entropy_col: str) -> Column:
        return F.try_divide(entropy_col, "most_entropy")

    importance = (
        _BASE_WEIGHT
        + _PRESENTATION_WEIGHT * normalize_entropy("style_entropy")
        + _CONTENT_WEIGHT * (1 - normalize_entropy("block_entropy"))
    )
    return salted_join(nodes.filter(n_chars > 0), roots, ["site"]).select(
        *_NODE_KEY,
        "n_chars",
        "prior",
        F.coalesce(importance, F.lit(1.0)).alias("importance"),
    )


def _extract_outlines(batch: pa.RecordBatch) -> pa.RecordBatch:
    """Extract each page's nodes and distinct blocks, replacing styles and texts with hashes."""
    nodes, blocks, offsets = [], [], [(0, 0)]
    for page in map(_parse, to_python_objects(batch["text"])):
        for node, prior in zip(page.nodes, _compute_priors(page)):
            style_hash = xxh3_64_intdigest(" ".join(node.style).encode())
            nodes.append((node.path, style_hash, node.n_chars, prior))
        for node, text in dict.fromkeys(page.blocks):
            blocks.append((node.path, xxh3_64_intdigest(text.encode()), len(text)))
        offsets.append((len(nodes), len(blocks)))
    node_offsets, block_offsets = np.array(offsets).T
    return (
        batch.drop_columns("text")
        .append_column(
            "nodes", to_list_array(_to_struct_array(nodes, _NODE_RECORD), node_offsets)
        )
        .append_column(
            "blocks",
            to_list_array(_to_struct_array(blocks, _BLOCK_RECORD), block_offsets),
        )
    )


def _compute_priors(page: Page) -> list[float]:
    boilerplate, priors = page.marked_nodes(), []
    candidates = [node for node in page.nodes if node not in boilerplate]
    max_focus = max(node.focus for node in candidates)
    headline = max(candidates, key=lambda node: (node.has_headline, node.focus))
    for node in page.nodes:
        position_prior = (
            1.0
            if node.focus == max_focus or node is headline
            else _OUTSIDE_ARTICLE_PRIOR
        )
        non_link_ratio = 1 - node.n_linked / max(node.n_chars, 1)
        priors.append(
            0.0
            if node in boilerplate
            else position_prior * min(2 * non_link_ratio, 1.0)
        )
    return priors


def _prune_pages(html: pa.Array, kept_paths: pa.ListArray) -> pa.StringArray:
    texts = []
    for page, paths in zip(
        map(_parse, to_python_objects(html)), Ragged.of_lists(kept_paths)
    ):
        path_set = set(paths.view(np.uint64).tolist())
        texts.append(
            "\n\n".join(text for node, text in page.blocks if node.path in path_set)
        )
    return pa.array(texts, pa.string())


def _parse(html: bytes) -> Page:
    return Page(html.decode("utf-8-sig", errors="replace"))


def _to_struct_array(records: list[tuple], record_type: np.dtype) -> pa.StructArray:
    """Build a struct array, reinterpreting uint64 as int64 because Spark has no unsigned types."""
    table = np.array(records, record_type)
    columns = [table[name] for name in record_type.names]
    signed_columns = [
        values.view(np.int64) if values.dtype.kind == "u" else values
        for values in columns
    ]
    return pa.StructArray.from_arrays(signed_columns, record_type.names)
