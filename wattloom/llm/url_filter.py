"""URL classification using explicit rules and a per-host tree of path templates, implemented entirely in Spark SQL.

In a host's tree, numbers and ids are normalized to ``{n}`` and ``{id}``. Sibling branches that are rare, or whose
bad-page rate is similar to the others', merge into the wildcard ``*``. Those that differ significantly merge with
siblings of a similar rate, as ``{first,...}``. Merged branches combine their subtrees. A template is blocked if its
purity, the smoothed fraction of its labelled pages that are bad, is too high.

There is no limit on path depth. A node spans all levels down to the first with a significant branch, so the number of
iterations depends on how often the tree splits rather than on its depth.
"""

import string
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattloom.llm.frames import sanitize_text
from wattloom.operators.joins import join_skewed
from wattloom.workspace import materialize

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"

# Eight or more hexadecimal characters, optionally with dashes, including at least one letter and one digit.
_ID_PATTERN = r"(?i)(?<![0-9a-z-])(?=[0-9-]*+[a-f])(?=[a-f-]*+[0-9])[0-9a-f][0-9a-f-]{7,}+(?![a-z])"

# Sentinel for the end of a path. It cannot occur in a segment.
_END_OF_PATH = "/"
_WILDCARD = -1
_COUNT_COLUMNS = ("pages", "labelled", "bad")


class UrlRule(NamedTuple):
    """A rule that assigns ``verdict`` to URLs on ``host`` or its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str


@dataclass(frozen=True)
class PathTreeSettings:
    """Settings for building and scoring path trees.

    A branch is significant if it has at least ``min_pages`` pages and its bad-page rate is more than ``min_z`` standard
    errors from that of its siblings. Significant branches merge if their rates fall in the same one of ``bands``
    equal-width bins. A node's purity is smoothed towards a prior from its siblings and ancestors, with a pseudo-count
    of ``smoothing`` pages.
    """

    min_pages: int = 5
    min_z: float = 3.0
    bands: int = 4
    smoothing: float = 10.0
    max_purity: float = 0.5


def extract_host_and_path(url: Column) -> tuple[Column, Column]:
    """Return the lowercased host and the path of a URL.

    The host runs from the first ``://`` to the next ``/``, ``?`` or ``#``. The path is the rest, up to ``?`` or ``#``.
    """
    host, path = (
        F.regexp_extract(url, _HOST_AND_PATH_PATTERN, group) for group in (1, 2)
    )
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase), path


def classify_urls(
    pages: DataFrame,
    is_bad: Column,
    rules: Sequence[UrlRule] = (),
    settings: PathTreeSettings = PathTreeSettings(),
    key_col: str = "page_id",
    url_col: str = "url",
) -> DataFrame:
    """Return ``page_id``, ``host``, ``path``, ``rule``, ``verdict``, ``template`` and its ``purity`` for each row.

    ``is_bad`` is the page's label, or null if it is unlabelled. The longest matching rule (host plus path) determines
    the verdict, with ties going to the first. If no rule matches, the template determines it: 'block' or 'allow'.

    URLs that are null or lack ``://`` get an empty host and path and are classified as one group. Duplicate rows and
    rows with a null key are counted and classified like any other. Without labels, no template is blocked. Extra
    columns are ignored, URLs are never truncated, and an empty input yields an empty result.
    """
    host, path = extract_host_and_path(sanitize_text(url_col))
    urls = pages.select(
        F.col(key_col).alias("page_id"),
        host.alias("host"),
        path.alias("path"),
        is_bad.alias("is_bad"),
    )
    urls = materialize(urls.withColumn("shape", _normalize_path(F.col("path"))))

    matched_rule = F.lit(None).cast("struct<name: string, verdict: string>")
    for verdict, host_suffix, path_prefix in sorted(
        reversed(rules), key=lambda rule: len(rule.host + rule.path)
    ):
        is_match = F.concat(F.lit("."), "host").endswith(f".{host_suffix}") & F.col(
            "path"
        ).startswith(path_prefix)
        rule_struct = F.struct(
            F.lit(host_suffix + path_prefix).alias("name"),
            F.lit(verdict).alias("verdict"),
        )
        matched_rule = F.when(is_match, rule_struct).otherwise(matched_rule)
    template_verdict = F.when(F.col("purity") > settings.max_purity, "block").otherwise(
        "allow"
    )
    return join_skewed(
        urls, learn_path_templates(urls, settings), ["host", "shape"]
    ).select(
        "page_id",
        "host",
        "path",
        matched_rule["name"].alias("rule"),
        F.coalesce(matched_rule["verdict"], template_verdict).alias("verdict"),
        "template",
        "purity",
    )


def _normalize_path(path: Column) -> Column:
    """Replace ids and numbers with placeholders and join the non-empty path segments with slashes."""
    masked_path = F.regexp_replace(
        F.regexp_replace(path, _ID_PATTERN, "{id}"), "[0-9]+", "{n}"
    )
    return F.concat_ws("/", F.array_remove(F.split(masked_path, "/"), ""))


def learn_path_templates(urls: DataFrame, settings: PathTreeSettings) -> DataFrame:
    """Learn the ``template`` and ``purity`` of each ``host`` and ``shape`` from rows labelled with ``is_bad``.

    All hosts' trees are built together using aggregations and joins over counts, so no single task holds a whole host.
    """
    shapes = urls.groupBy("host", "shape").agg(
        F.count("*").alias("pages"),
        F.count("is_bad").alias("labelled"),
        F.count_if("is_bad").alias("bad"),
    )
    shapes = materialize(shapes.withColumn("shape_id", F.monotonically_increasing_id()))
    n_labelled, n_bad = shapes.agg(F.sum("labelled"), F.sum("bad")).first()
    global_prior = F.lit((n_bad or 0) / ((n_labelled or 0) + settings.smoothing))
    roots = shapes.groupBy("host").agg(
        _build_node(
            F.min("shape_id"), F.sum("labelled"), F.sum("bad"), global_prior
        ).alias("node")
    )
    segment_cols = F.posexplode(
        F.array_append(F.array_remove(F.split("shape", "/"), ""), _END_OF_PATH)
    ).alias("level", "segment")
    segments = join_skewed(shapes, roots, ["host"]).select(
        "shape_id", segment_cols, *_COUNT_COLUMNS, "node"
    )

    iterations = []
    while not iterations or not iterations[-1].filter("forks").isEmpty():
        segments = materialize(segments)
        iterations.append(materialize(_traverse_path_tree(segments, settings)))
        splits = (
            iterations[-1]
            .filter("forks")
            .selectExpr("shape_id", "level as fork", "node")
        )
        segments = (
            segments.drop("node")
            .join(splits, "shape_id")
            .filter("level > fork")
            .drop("fork")
        )

    template = F.array_join(
        F.sort_array(F.collect_list(F.struct("level", "step")))["step"], ""
    )
    scored_templates = (
        reduce(DataFrame.union, iterations)
        .groupBy("shape_id")
        .agg(
            F.coalesce(F.nullif(template, F.lit("")), F.lit("/")).alias("template"),
            F.max_by(_smoothed_purity(0, 0, settings), "level").alias("purity"),
        )
    )
    return shapes.join(scored_templates, "shape_id").select(
        "host", "shape", "template", "purity"
    )


def _build_node(
    first_shape_id: Column, n_labelled: Column, n_bad: Column, prior: Column
) -> Column:
    fields = {
        "first_shape": first_shape_id,
        "labelled": n_labelled,
        "bad": n_bad,
        "expected": prior,
    }
    return F.struct(*(value.alias(name) for name, value in fields.items()))


def _smoothed_purity(
    excluded_labelled: Column | int,
    excluded_bad: Column | int,
    settings: PathTreeSettings,
) -> Column:
    """Return the smoothed bad-page rate of ``node`` after subtracting the excluded page counts.

    A branch is smoothed towards its parent's rate excluding the branch itself. Otherwise the same few labels would be
    counted again at every level of a deep path.
    """
    smoothed_bad = (
        F.col("node.bad") - excluded_bad + settings.smoothing * F.col("node.expected")
    )
    return smoothed_bad / (
        F.col("node.labelled") - excluded_labelled + settings.smoothing
    )


def _traverse_path_tree(segments: DataFrame, settings: PathTreeSettings) -> DataFrame:
    """Compute the template ``step`` for each segment of each shape, down to the level where its ``node`` splits.

    At that level the matching child becomes the shape's new node, and ``forks`` is true unless the path has ended.
    """
    aggregates = [
        *(F.sum(name).alias(name) for name in _COUNT_COLUMNS),
        F.min("shape_id").alias("shape_id"),
    ]
    n_pages, n_labelled, n_bad = map(F.col, _COUNT_COLUMNS)

    pooled_rate = _smoothed_purity(0, 0, settings)
    deviation = F.abs(
        n_bad - n_labelled * _smoothed_purity(n_labelled, n_bad, settings)
    )
    n_sibling_labelled = F.col("node.labelled") - n_labelled
    variance = (
        n_labelled
        * pooled_rate
        * (1 - pooled_rate)
        * (1 + n_labelled / (n_sibling_labelled + settings.smoothing))
    )
    is_significant = (
        (n_pages >= settings.min_pages)
        & (n_sibling_labelled > 0)
        & (deviation > settings.min_z * F.sqrt(variance))
    )
    band = F.least(
        F.floor(F.try_divide(settings.bands * n_bad, n_labelled)),
        F.lit(settings.bands - 1),
    )
    group_cols = {
        "group": F.when(is_significant, band).otherwise(_WILDCARD),
        "has_ended": F.col("segment") == _END_OF_PATH,
    }
    branch_keys = ["node", "level", "segment"]
    merge_keys = ["node", "level", *group_cols]
    branches = materialize(
        segments.groupBy(*branch_keys).agg(*aggregates).withColumns(group_cols)
    )

    splits = (
        branches.filter(F.col("group") != _WILDCARD)
        .groupBy("node")
        .agg(F.min("level").alias("fork"))
    )
    visited = join_skewed(branches, splits, ["node"], "left").filter(
        "fork is null or level <= fork"
    )
    merged = visited.groupBy(*merge_keys, "fork").agg(
        *aggregates, F.count("*").alias("n"), F.min("segment").alias("first")
    )
    step = (
        F.when(F.col("has_ended"), "")
        .when(
            (F.col("n") == 1) & (n_pages >= settings.min_pages),
            F.concat(F.lit("/"), "first"),
        )
        .when(F.col("group") == _WILDCARD, "/*")
        .otherwise(F.format_string("/{%s,...}", "first"))
    )
    child = F.when(
        F.expr("level = fork"),
        _build_node(
            F.col("shape_id"),
            n_labelled,
            n_bad,
            _smoothed_purity(n_labelled, n_bad, settings),
        ),
    )
    transitions = join_skewed(
        branches,
        merged.select(*merge_keys, step.alias("step"), child.alias("child")),
        merge_keys,
    )
    matched_segments = join_skewed(
        segments,
        transitions.select(*branch_keys, "has_ended", "step", "child"),
        branch_keys,
    )
    output_exprs = [
        "child is not null and not has_ended as forks",
        "coalesce(child, node) as node",
    ]
    return matched_segments.selectExpr("shape_id", "level", "step", *output_exprs)
