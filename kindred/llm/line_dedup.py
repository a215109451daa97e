"""Drop the lines that a site repeats on too large a share of its pages.

Navigation, notices and advertising stand on many pages of one site, while text
that people came for stands on few. A line's share is the number of the site's
pages that hold it, divided by all pages of the site.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kindred.workspace import materialize


def html_lines(html: Column) -> Column:
    """The text of a web page, one line per block element."""
    text = F.regexp_replace(html, r"(?is)<(script|style|head)\b.*?</\1\s*>|<!--.*?-->", "")
    text = F.regexp_replace(text, r"(?i)</?(p|div|li|ul|ol|h[1-6]|br|tr|table|nav|article|section|header|footer|body|html)\b[^>]*>", "\n")
    return F.regexp_replace(F.regexp_replace(text, r"<[^>]*>", ""), r"\s*\n\s*", "\n")


def _line_keys(text: Column) -> Column:
    """A 64-bit key for each line, blanks around it left out; null for blank ones."""
    return F.transform(F.split(text, "\n"), lambda line: F.when(F.trim(line) != "", F.xxhash64(F.trim(line))))


def drop_boilerplate_lines(pages: DataFrame, site_column: str, text_column: str = "text", most_share: float = 0.1) -> DataFrame:
    """Return ``pages`` with the same columns and rows; the text of a page loses every
    line that stands on more than ``most_share`` of its site's other pages.

    Blank lines stay, and so does all of a site's only page. A page whose lines all go
    keeps an empty text; null texts stay null but count as pages. Pages without a site
    are one site. Repeated rows count each.

    Only line keys and counts are shuffled. What comes back for a site is one list:
    it has at most (mean lines of a page / ``most_share``) entries, whatever the
    number of pages.
    """
    site = F.coalesce(F.xxhash64(F.lit(1), F.col(site_column).cast("string")), F.lit(0))
    keys = F.coalesce(_line_keys(F.col(text_column)), F.array().cast("array<bigint>"))
    lines = pages.select(site.alias("site"), F.array_distinct(F.array_append(keys, F.lit(None).cast("bigint"))).alias("lines"))  # null: the page itself
    held = lines.select("site", F.explode_outer("lines").alias("line")).groupBy("site", "line").agg(F.count("*").alias("held"))
    held = materialize(held.where("held > 1 or line is null"))
    total = held.where("line is null").select("site", F.col("held").alias("pages"))
    common = held.where("line is not null").join(total, "site").where(F.col("held") - 1 > most_share * (F.col("pages") - 1))
    common = materialize(common.groupBy("site").agg(F.collect_set("line").alias("lines")))

    whole = F.struct(*[F.col(f"`{c}`") for c in pages.columns]).alias("page")
    rows = pages.select(whole, site.alias("site"), F.col(text_column).alias("text")).join(common, "site", "left")
    kept = F.filter(F.split("text", "\n"), lambda line: ~F.array_contains("lines", F.xxhash64(F.trim(line))) | (F.trim(line) == ""))
    rows = rows.select("page", F.when(F.col("lines").isNull(), F.col("text")).otherwise(F.array_join(kept, "\n")).alias("left"))
    return rows.select(*[F.col("left" if c == text_column else f"page.`{c}`").alias(c) for c in pages.columns])


def drop_repeated_lines(
    documents: DataFrame,
    site_column: str,
    id_column: str = "doc_id",
    text_column: str = "text",
    most_share: float = 0.1,
    least_texts: int = 5,
    least_left: float = 0.2,
    long_line: int = 60,
) -> DataFrame:
    """Return ``documents`` with the same columns and rows; the text loses every line
    that stands in more than ``most_share`` of its site's different texts, and in
    ``least_texts`` at least.

    A line of ``long_line`` characters or more is hardly repeated by chance. When
    ``least_texts`` different texts of all sites together hold it, whatever their
    share, it stays only in the text with the smallest id, so that a passage spread
    over many sites is found in a table of any size and yet not lost.

    For collections whose near duplicates are removed afterwards: copies of a text
    count once, so that they do not make its lines look like boilerplate. A text of
    which less than ``least_left`` would stay, in characters, is one of many near
    copies or nothing but boilerplate. It stays whole, so that one copy can be kept.

    Line keys and counts are shuffled, and the documents themselves once, at every
    size of the table: how many texts lose lines has no bound.
    """
    site = F.coalesce(F.xxhash64(F.lit(1), F.col(site_column).cast("string")), F.lit(0))
    text = F.col(text_column)

    def keys(wanted: Callable[[Column], Column]) -> Column:
        lines = F.filter(F.split(text, "\n"), lambda line: (F.trim(line) != "") & wanted(F.length(F.trim(line))))
        return F.array_distinct(F.transform(F.coalesce(lines, F.array().cast("array<string>")), lambda line: F.xxhash64(F.trim(line))))

    short, long = keys(lambda length: length < long_line), keys(lambda length: length >= long_line)
    texts = documents.select(site.alias("site"), F.xxhash64(text).alias("text_key"), F.col(id_column).alias("id"), short.alias("short"), long.alias("long"))
    texts = materialize(texts.groupBy("site", "text_key").agg(F.min("id").alias("id"), F.first("short").alias("short"), F.first("long").alias("long")))
    total = texts.groupBy("site").agg(F.count("*").alias("texts"))
    short = texts.select("site", "text_key", F.explode("short").alias("line"))
    held = short.groupBy("site", "line").agg(F.count("*").alias("held")).where(F.col("held") >= least_texts)
    common = materialize(held.join(total, "site").where(F.col("held") > most_share * F.col("texts")).select("site", "line"))
    long = texts.select("site", "text_key", "id", F.explode("long").alias("line"))
    spread = long.groupBy("text_key", "line").agg(F.min("id").alias("id")).groupBy("line")
    spread = spread.agg(F.count("*").alias("held"), F.min(F.struct("id", "text_key")).alias("keeper"))
    spread = materialize(spread.where(F.col("held") >= least_texts).select("line", F.col("keeper.text_key").alias("keeper")))
    spread = long.join(spread, "line").where("text_key != keeper").select("site", "line", "text_key")
    lost = short.join(common, ["site", "line"]).unionByName(spread)
    lost = materialize(lost.groupBy("site", "text_key").agg(F.collect_set("line").alias("lines")))

    whole = F.struct(*[F.col(f"`{c}`") for c in documents.columns]).alias("document")
    rows = documents.select(whole, site.alias("site"), F.xxhash64(text).alias("text_key"), text.alias("text"))
    rows = rows.join(lost.hint("merge"), ["site", "text_key"], "left")
    kept = F.filter(F.split("text", "\n"), lambda line: ~F.array_contains("lines", F.xxhash64(F.trim(line))) | (F.trim(line) == ""))
    rows = rows.select("document", "text", F.when(F.col("lines").isNotNull(), F.array_join(kept, "\n")).alias("left"))
    left = F.when(F.length(F.trim("left")) >= least_left * F.length("text"), F.col("left")).otherwise(F.col("text"))
    return rows.select(*[(left if c == text_column else F.col(f"document.`{c}`")).alias(c) for c in documents.columns])
