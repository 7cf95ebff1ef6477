"""Remove lines repeated across many pages of a site, using only DataFrame operations."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfstar.functions.sql import double, aliased_columns
from halfstar.llm.columns import let, restore_columns, alias_by_position, expand_struct
from halfstar.operators.lookup import Lookup, attach
from halfstar.sources.scratch import stage

MAX_RATIO = 0.02
MIN_PAGES = 5

# A page is mostly boilerplate if frequent lines exceed this fraction of its characters.
_MAJORITY_RATIO = 0.5

_LINES = r"split(text, '\n')"
_TRIMMED_LINE = r"btrim(line, ' \t\r')"


def find_boilerplate_lines(
    docs: DataFrame,
    host: str = "source",
    max_ratio: float = MAX_RATIO,
    min_pages: int = MIN_PAGES,
) -> DataFrame:
    """Return ``(host, line_hash, n_pages, host_pages)`` for each host's boilerplate lines.

    A line is boilerplate if it appears on more than ``max_ratio`` of the host's pages and on at
    least ``min_pages``, which protects small sites. Pages are deduplicated by host and text, so a
    page fetched many times does not become boilerplate. Only hashes are shuffled, and counts are
    partitioned by host and line, so a large host does not cause skew.
    """
    if not 0 < max_ratio <= 1:
        raise ValueError("The boilerplate ratio must be above 0 and at most 1")
    hashes_sql = f"""array_distinct(transform(
        filter({_LINES}, line -> {_TRIMMED_LINE} <> ''), line -> xxhash64({_TRIMMED_LINE})))"""
    pages_df = (
        docs.select(F.col(host).alias("host"), "text")
        .dropna()
        .select("host", *aliased_columns(page="unhex(md5(text))", hashes=hashes_sql))
        .distinct()
    )
    # Append a null sentinel to every page, so that its count is the host's total page count.
    counts_df = stage(
        pages_df.select(
            "host", *aliased_columns(line_hash="explode(array_append(hashes, NULL))")
        )
        .groupBy("host", "line_hash")
        .agg(*aliased_columns(n_pages="count(*)"))
        .where(f"n_pages >= {int(min_pages)}")
    )
    totals_df = counts_df.where("line_hash IS NULL").selectExpr(
        "host", "n_pages AS host_pages"
    )
    lines_df = attach(
        counts_df.where("line_hash IS NOT NULL"), Lookup.measure(totals_df, "host")
    )
    return lines_df.where(f"n_pages / host_pages > {double(max_ratio)}")


def strip_boilerplate(
    docs: DataFrame,
    host: str = "source",
    max_ratio: float = MAX_RATIO,
    min_pages: int = MIN_PAGES,
) -> DataFrame:
    """Remove from ``text`` the lines that ``find_boilerplate_lines`` reports for each ``host``.

    Lines are split on line feeds and trimmed for comparison. All other lines are unchanged,
    including blank lines and those whose page ratio equals ``max_ratio``. Each input row produces
    one output row, with ``n_lines`` and ``n_removed`` replacing any columns of those names. A null
    text stays null and has no lines, and nothing is removed from rows with a null host. Pages are
    never truncated, and empty input produces empty output.
    """
    stripped_df = _strip_frequent_lines(
        docs, host, find_boilerplate_lines(docs, host, max_ratio, min_pages)
    )
    return restore_columns(
        stripped_df, docs, text="cleaned", n_lines="n_lines", n_removed="n_removed"
    )


def drop_boilerplate(
    docs: DataFrame,
    host: str = "source",
    max_ratio: float = MAX_RATIO,
    min_pages: int = MIN_PAGES,
    keep_one_copy: bool = False,
) -> DataFrame:
    """Like ``strip_boilerplate``, but add no columns and drop rows that are all boilerplate.

    An article with several near-duplicates on a site can be as frequent as a banner. With
    ``keep_one_copy``, a frequent line is retained on one page if most pages containing it consist
    mostly of frequent lines. The page with the most such text is chosen, so one complete copy of
    the article remains.
    """
    frequent_df = find_boilerplate_lines(docs, host, max_ratio, min_pages)
    if keep_one_copy:
        frequent_df = _assign_retaining_pages(docs, host, frequent_df)
    stripped_df = _strip_frequent_lines(docs, host, frequent_df)
    return restore_columns(
        stripped_df.where(r"n_removed = 0 OR cleaned RLIKE r'\S'"), docs, text="cleaned"
    )


def _assign_retaining_pages(
    docs: DataFrame, host: str, frequent_df: DataFrame
) -> DataFrame:
    """Return each frequent line with ``home``, the hash of the page that retains it, or null."""
    df = attach(
        docs.select(F.col(host).alias("host"), "text"),
        _build_host_lookup(frequent_df),
        how="inner",
    )
    pages_df = _remove_matching_lines(df, "listed").select(
        "host",
        "hits",
        *aliased_columns(
            page="xxhash64(text)", n_shared="length(text) - length(cleaned)"
        ),
        *aliased_columns(
            is_hollow=f"length(cleaned) < {double(1 - _MAJORITY_RATIO)} * length(text)"
        ),
    )
    best_page_sql = "max_by(page, struct(is_hollow, n_shared, page))"
    return (
        pages_df.where("size(hits) > 0")
        .distinct()
        .select("*", *aliased_columns(line_hash="explode(hits)"))
        .groupBy("host", "line_hash")
        .agg(
            *aliased_columns(
                home=f"IF(2 * count_if(is_hollow) > count(*), {best_page_sql}, NULL)"
            )
        )
    )


def _strip_frequent_lines(
    docs: DataFrame, host: str, frequent_df: DataFrame
) -> DataFrame:
    """Alias the input columns by position and add ``cleaned``, ``n_lines`` and ``n_removed``.

    Each host's hashes are joined to its pages as one array, which avoids exploding and regrouping
    the texts. The array is at most ``1 / max_ratio`` times as long as the host's average page.
    """
    df = docs.select(*alias_by_position(docs), F.col(host).alias("host"), "text")
    df = attach(df, _build_host_lookup(frequent_df))
    if "home" not in frequent_df.columns:
        return _remove_matching_lines(df, "listed")
    removable_sql = "filter(listed, (line_hash, place) -> NOT homes[place] <=> page)"
    return _remove_matching_lines(df, let(removable_sql, page="xxhash64(text)"))


def _build_host_lookup(frequent_df: DataFrame) -> Lookup:
    """Collect each host's line hashes as ``listed``, and any ``home`` as a parallel array."""
    by_host_df = frequent_df.groupBy("host").agg(
        *aliased_columns(found="sort_array(collect_list(struct(*)))")
    )
    home_cols = ["found.home AS homes"] if "home" in frequent_df.columns else []
    return Lookup.build(
        by_host_df.selectExpr("host", "found.line_hash AS listed", *home_cols), "host"
    )


def _remove_matching_lines(df: DataFrame, hashes_sql: str) -> DataFrame:
    """Add the ``hits`` among ``hashes_sql``, the ``cleaned`` text without them and line counts."""
    # Hash-bucket the page's matches to avoid scanning all of them for each line of a long page.
    hits_sql = f"array_intersect({hashes_sql}, transform(lines, line -> xxhash64({_TRIMMED_LINE})))"
    n_bins = "int(sqrt(size(hits)))"
    bins_sql = f"""IF(size(hits) > 0, transform(
        sequence(0, {n_bins} - 1), bin -> filter(hits, hit -> pmod(hit, {n_bins}) = bin)), NULL)"""
    kept_sql = f"""IF(bins IS NULL, lines, filter(lines, line -> NOT array_contains(
        bins[int(pmod(xxhash64({_TRIMMED_LINE}), size(bins)))], xxhash64({_TRIMMED_LINE}))))"""
    result_sql = """struct(
        hits AS hits,
        array_join(kept, '\\n') AS cleaned,
        bigint(coalesce(array_size(lines), 0)) AS n_lines,
        bigint(coalesce(array_size(lines) - array_size(kept), 0)) AS n_removed)"""
    return expand_struct(
        df,
        F.expr(
            let(result_sql, lines=_LINES, hits=hits_sql, bins=bins_sql, kept=kept_sql)
        ),
    )
