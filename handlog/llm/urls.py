"""Judging URLs by host rules and, where none applies, by templates of the host's paths.

Every host gets a tree of path templates. Segments that vary from page to page
become wildcards, and branches whose pages look alike, in where they lead and in
how they are labelled, are merged. A template whose labelled pages are nearly all
blocked is rejected with all its pages.
"""

from __future__ import annotations

import math
from collections.abc import Iterable
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from handlog.plans.staging import stored

BLOCK, ALLOW = "block", "allow"
#: Deeper segments of a path are one wildcard together.
DEPTH = 8
#: A segment or branch of its own holds at least this share of its host's pages, so a host's tree stays small.
SHARE = 0.01
#: Branches are told apart with this chance of error.
ALPHA = 0.05
#: The least smoothed purity of a rejected template.
PURITY = 0.9
REST = "**"


def host_and_path(url: Column) -> tuple[Column, Column]:
    """What stands between the first `://` and the next `/`, `?` or `#`, with A-Z lowered, and the path after it.

    Both are empty for NULL and for a URL without `://`.
    """
    start = F.instr(url, "://")
    rest = F.when(start > 0, F.substring(url, start + 3, F.length(url)))
    part = lambda i: F.coalesce(F.regexp_extract(rest, r"^([^/?#]*+)([^?#]*+)", i), F.lit(""))
    return F.translate(part(1), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), part(2)


def matching_rule(host: Column, path: Column, rules: Iterable[str]) -> Column:
    """The longest rule, such as `example.com/de/`, that fits; NULL without one.

    A rule fits its host and all subdomains, if the path starts with the rule's.
    The rules are tried one after another, so this is for short lists.
    """
    def fits(rule: str) -> Column:
        site, slash, start = rule.partition("/")
        return ((host == site) | host.endswith(f".{site}")) & path.startswith(slash + start)

    longest = sorted(rules, key=lambda r: (-len(r), r))
    return reduce(lambda found, rule: F.coalesce(found, F.when(fits(rule), rule)), longest, F.lit(None).cast("string"))


def url_verdicts(
    pages: DataFrame, rules: dict[str, str], page_id: str = "page_id", url: str = "url", blocked: str | None = None
) -> DataFrame:
    """One row per page: its id, host, path, rule, verdict, and the template and purity behind it.

    `rules` gives block or allow for hosts and path starts. A rule's verdict
    stands, and it labels the page. Further labels may come from the boolean column
    `blocked`, NULL for unlabelled pages. Other pages are blocked if their
    template's purity is at least PURITY: the share of blocked pages among its
    labelled ones, with one blocked and one allowed page added.

    Pages without a URL, or whose URL has no `://`, have an empty host and path and
    belong to one host. Repeated rows count as often as they occur. An empty
    table gives an empty result. Other columns are ignored.
    """
    host, path = host_and_path(F.col(url))
    rows = pages.select(
        F.col(page_id).alias("page"), host.alias("host"), path.alias("path"),
        (F.col(blocked) if blocked else F.lit(None).cast("boolean")).alias("label"),
    ).withColumn("rule", matching_rule(F.col("host"), F.col("path"), rules))
    by_rule = reduce(lambda found, r: F.when(F.col("rule") == r, rules[r]).otherwise(found), rules, F.lit(None).cast("string"))
    rows = rows.withColumn("ruled", by_rule).withColumn("label", F.coalesce(F.col("ruled") == BLOCK, "label"))
    rows = rows.withColumn("segments", _segments(F.col("path")))
    known = stored(_frequent_segments(rows), "url-segments")
    templated = stored(
        rows.join(known.withColumnRenamed("host", "of"), F.col("host") == F.col("of"), "left")
        .withColumn("segments", _generalised(F.col("segments"), F.col("frequent")))
        .select("page", "host", "path", "rule", "ruled", "label", "segments"),
        "url-templates",
    )
    trees = stored(_trees(templated), "url-trees").withColumnRenamed("host", "of")
    # The deepest branch that the page lies in.
    inside = F.filter(_starts(F.col("segments")), lambda p: F.map_contains_key("branches", p))
    judged = templated.join(trees, F.col("host") == F.col("of"), "left").withColumn(
        "branch", F.col("branches")[F.element_at(inside, -1)]
    )
    learned = F.when(F.col("branch.purity") >= PURITY, BLOCK).otherwise(ALLOW)
    return judged.select(
        F.col("page").alias(page_id), "host", "path", "rule", F.coalesce("ruled", learned).alias("verdict"),
        F.col("branch.template").alias("template"), F.col("branch.purity").alias("purity"),
    )


def _segments(path: Column) -> Column:
    """The path's segments with numbers and long keys as wildcards; a number may have an ending, such as `.html`."""
    parts = F.filter(F.split(path, "/"), lambda s: s != "")
    shape = lambda s: F.regexp_replace(F.when(s.rlike("^[0-9a-fA-F-]{16,}$"), "<key>").otherwise(s), "[0-9]+", "<n>")
    first = F.transform(F.slice(parts, 1, DEPTH), shape)
    return F.when(F.size(parts) > DEPTH, F.concat(first, F.array(F.lit(REST)))).otherwise(first)


def _frequent_segments(rows: DataFrame) -> DataFrame:
    """host, frequent: per depth, the segments that many of the host's pages have there."""
    places = rows.select("host", F.posexplode("segments").alias("depth", "segment"))
    counts = places.groupBy("host", "depth", "segment").agg(F.count(F.lit(1)).alias("n"))
    totals = rows.groupBy(F.col("host").alias("of")).agg(F.count(F.lit(1)).alias("pages"))
    common = counts.join(totals, F.col("host") == F.col("of")).where((F.col("n") > 1) & (F.col("n") >= SHARE * F.col("pages")))
    return common.groupBy("host").agg(F.collect_set(F.struct("depth", "segment")).alias("frequent"))


def _generalised(segments: Column, frequent: Column) -> Column:
    """The segments with a wildcard for each that is not frequent at its place."""
    known = lambda s, i: F.array_contains(frequent, F.struct(i.alias("depth"), s.alias("segment")))
    return F.transform(segments, lambda s, i: F.when(known(s, i), s).otherwise("*"))


def _starts(segments: Column) -> Column:
    """Every start of the path, from `/` on; segments hold no slash."""
    return F.transform(F.sequence(F.lit(0), F.size(segments)), lambda i: F.concat(F.lit("/"), F.array_join(F.slice(segments, 1, i), "/")))


def _trees(templated: DataFrame) -> DataFrame:
    """host, branches: for each start of a path that many pages share, its merged template and purity."""
    counts = [
        F.count(F.lit(1)).alias("n"), F.count_if("label").alias("blocked"), F.count_if(~F.col("label")).alias("allowed"),
    ]
    templates = templated.groupBy("host", "segments").agg(*counts)
    starts = templates.withColumn("start", F.explode(_starts(F.col("segments")))).groupBy("host", "start").agg(
        *[F.sum(c).alias(c) for c in ("n", "blocked", "allowed")]
    )
    totals = starts.where("start = '/'").select(F.col("host").alias("of"), F.col("n").alias("pages"))
    kept = starts.join(totals, F.col("host") == F.col("of")).where(F.col("n") >= SHARE * F.col("pages")).drop("of", "pages")

    def merge(table: pa.Table) -> pa.Table:
        counts = {s: (n, b, a) for s, n, b, a in zip(*(table.column(c).to_pylist() for c in ("start", "n", "blocked", "allowed")))}
        found = [(table.column("host")[0].as_py(), s, t, p) for s, (t, p) in merged_branches(counts).items()]
        names = ["host", "start", "template", "purity"]
        return pa.table(dict(zip(names, map(list, zip(*found)))))

    branches = kept.groupBy("host").applyInArrow(merge, "host string, start string, template string, purity double")
    entry = F.struct("start", F.struct("template", "purity"))
    return branches.groupBy("host").agg(F.map_from_entries(F.collect_list(entry)).alias("branches"))


def merged_branches(counts: dict[str, tuple[int, int, int]]) -> dict[str, tuple[str, float]]:
    """The template and purity of each branch, from its pages, blocked pages and allowed pages."""
    children: dict[str, dict[str, str]] = {start: {} for start in counts}
    for start in counts:
        if start != "/":
            above, _, segment = start.rpartition("/")
            children[above or "/"][segment] = start
    out: dict[str, tuple[str, float]] = {}

    def total(group: list[str]) -> tuple[int, int, int]:
        return tuple(map(sum, zip(*(counts[s] for s in group)))) if group else (0, 0, 0)

    def below(group: list[str]) -> dict[str, list[str]]:
        found: dict[str, list[str]] = {}
        for start in group:
            for segment, child in children[start].items():
                found.setdefault(segment, []).append(child)
        return found

    def alike(one: list[str], two: list[str]) -> bool:
        """Whether shares of labels and of further branches differ by no more than chance allows."""
        (n, *labels), (m, *others) = total(one), total(two)
        bound = math.sqrt(math.log(2 / ALPHA) / 2) * (1 / math.sqrt(n) + 1 / math.sqrt(m))
        if any(abs(a / n - b / m) > bound for a, b in zip(labels, others)):
            return False
        left, right = below(one), below(two)
        for segment in left.keys() | right.keys():
            a, b = left.get(segment, []), right.get(segment, [])
            if abs(total(a)[0] / n - total(b)[0] / m) > bound or (a and b and not alike(a, b)):
                return False
        return True

    def visit(group: list[str], template: str) -> None:
        _, blocked, allowed = total(group)
        for start in group:
            out[start] = (template or "/", (blocked + 1) / (blocked + allowed + 2))
        merged: list[tuple[list[str], list[str]]] = []
        for segment, branch in sorted(below(group).items(), key=lambda x: (-total(x[1])[0], x[0])):
            same = next((m for m in merged if alike(m[1], branch)), None)
            if same:
                same[0].append(segment)
                same[1].extend(branch)
            else:
                merged.append(([segment], branch))
        for segments, branch in merged:
            visit(branch, f"{template}/" + (segments[0] if len(segments) == 1 else f"({'|'.join(sorted(segments))})"))

    visit(["/"], "")
    return out
