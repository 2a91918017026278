"""Extract the main text of web pages using line-block text density (after Chen Xin, 2010).

Stripping the markup leaves lines of text, with blank lines wherever the layout changes. Text density in
a sliding window of lines rises sharply where an article begins and drops to zero where it ends.
Pages are independent, so this takes one scan and no shuffle.
"""

from itertools import pairwise

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cuadra.llm.batches import map_texts
from cuadra.llm.markup import (
    CONTAINER_TAGS,
    BOILERPLATE_KEYWORDS,
    HEADING_TAGS,
    Element,
    Line,
    parse_page_lines,
)

WINDOW_LINES = 2
# Minimum characters for a window to count as dense. On sparser pages, the densest window sets the threshold.
DENSITY_THRESHOLD_CHARS = 40
# Score multiplier for text under the page title, applied again inside an article or main element.
LANDMARK_BOOST = 8
# A header inside an element named with one of these keywords belongs to the article rather than the site.
ARTICLE_KEYWORDS = {"article", "entry", "post", "story"}


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Extract the main text from each row's `html`, returning `page_id`, `url`, `text` and `n_chars`.

    The text is the article's blocks in page order, one per line, without menus, headers, footers,
    sidebars, notices, adverts, forms, scripts, styles and comments. It is empty if the html is null or
    has no such text. Malformed markup is parsed on a best-effort basis, and duplicate rows are preserved.
    """
    source_df = pages.select("page_id", "url", F.col("html").alias("text"))
    extracted_df = map_texts(
        source_df, ["page_id", "url"], lambda batch: [main_texts(batch)], "text string"
    )
    return extracted_df.withColumn("n_chars", F.length("text").cast("long"))


def main_texts(pages: pa.Array) -> pa.Array:
    """Return the main text of each page in a batch."""
    return pa.array(map(main_text, pages.to_pylist()), pa.string())


def main_text(page: str) -> str:
    """Return the text of the highest-scoring dense segment and any other segments that continue the same article."""
    lines = parse_page_lines(page)
    page_weight = sum(line.weight for line in lines)
    dense_segments, segments = _find_text_segments(
        _insert_blank_lines(
            [line for line in lines if not _is_boilerplate(line, page_weight)]
        )
    )
    if not dense_segments:
        return ""
    main_segment = max(dense_segments, key=_score_segment)
    body_line = max(main_segment, key=lambda line: line.weight)
    article_segments = (
        segment
        for segment in segments
        if segment is main_segment
        or any(_is_body_continuation(line, body_line) for line in segment)
    )
    return "\n".join(line.text for segment in article_segments for line in segment)


def _is_boilerplate(line: Line, page_weight: int) -> bool:
    """Return whether the line is mostly links or is inside a hidden or non-content element."""
    in_main = False
    for element in line.path:
        in_main |= element.is_main or bool(
            element.words & ARTICLE_KEYWORDS and element.tag != "body"
        )
        if (
            in_main
            and line.tag in HEADING_TAGS
            and "header" in {element.tag, *element.words}
        ):
            continue
        if element.is_furniture:
            return True
        if (
            element.tag == "form" or element.words & BOILERPLATE_KEYWORDS
        ) and not _is_page_wrapper(element, page_weight):
            return True
    return line.weight < len(line.text) / 3 and (
        line.links > 2 or line.tag not in ("p", *HEADING_TAGS)
    )


def _is_page_wrapper(element: Element, page_weight: int) -> bool:
    wraps_content = element.tag in ("html", "body") or element.holds_main
    return wraps_content or (element.holds_title and element.weight > page_weight / 2)


def _is_body_continuation(line: Line, body_line: Line) -> bool:
    """Return whether a line has the article body's DOM structure, in the same or an identically named container."""
    path_signatures = [
        [(element.tag, element.names) for element in x.path] for x in (line, body_line)
    ]
    if path_signatures[0] != path_signatures[1] or _find_enclosing_article(
        line
    ) is not _find_enclosing_article(body_line):
        return False
    unshared_containers = [
        element
        for element in line.path
        if element not in body_line.path and element.tag in CONTAINER_TAGS
    ]
    return (
        not unshared_containers
        or any(element.names for element in unshared_containers)
        or (unshared_containers == [line.path[-1]] and line.tag == "div")
    )


def _find_enclosing_article(line: Line) -> Element | None:
    return next(
        (element for element in reversed(line.path) if element.tag == "article"), None
    )


def _insert_blank_lines(lines: list[Line]) -> list[Line | None]:
    padded_lines = lines[:1]
    for prev_line, line in pairwise(lines):
        padded_lines += [None] * _count_blanks_between(prev_line, line) + [line]
    return padded_lines


def _count_blanks_between(prev_line: Line, line: Line) -> int:
    """Count one blank per container that opens or closes between two lines, unless they clearly belong together."""
    if _find_enclosing_article(line) is not _find_enclosing_article(prev_line):
        return WINDOW_LINES
    crossed_containers = [
        element
        for element in set(line.path) ^ set(prev_line.path)
        if element.tag in CONTAINER_TAGS
    ]
    if (
        not crossed_containers
        or _find_enclosing_article(line)
        or _is_body_continuation(line, prev_line)
    ):
        return 0
    shares_container = any(
        element.tag in CONTAINER_TAGS - {"html", "body"}
        for element in set(line.path) & set(prev_line.path)
    )
    follows_title = prev_line.tag == "h1" and (
        shares_container or set(crossed_containers) <= set(line.path)
    )
    # Single-line cells indicate a data table rather than a layout table.
    if follows_title or all(
        element.tag == "td" and element.lines == 1 for element in crossed_containers
    ):
        return 0
    return len(crossed_containers) if shares_container else WINDOW_LINES


def _find_text_segments(
    lines: list[Line | None],
) -> tuple[list[list[Line]], list[list[Line]]]:
    """Split the lines at zero-density windows and return (dense segments, all segments)."""
    line_scores = [_score_line(line) if line else 0 for line in lines]
    densities = [sum(line_scores[i : i + WINDOW_LINES]) for i in range(len(lines) + 1)]
    threshold = min(DENSITY_THRESHOLD_CHARS, max(densities))
    boundaries = [-1, *(i for i, density in enumerate(densities) if not density)]
    spans = [
        slice(start + 1, end) for start, end in pairwise(boundaries) if end > start + 1
    ]
    segments = [[line for line in lines[span] if line] for span in spans]
    return [
        segment
        for segment, span in zip(segments, spans)
        if max(densities[span]) >= threshold
    ], segments


def _score_line(line: Line) -> int:
    in_main = any(element.is_main for element in line.path)
    return max(line.weight, 1) * (LANDMARK_BOOST if in_main else 1)


def _score_segment(stretch: list[Line]) -> int:
    has_title = len(stretch) > 1 and any(line.tag == "h1" for line in stretch)
    return sum(map(_score_line, stretch)) * (LANDMARK_BOOST if has_title else 1)
