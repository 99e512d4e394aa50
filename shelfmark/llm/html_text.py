"""Extract the main text of web pages from the article slots of each host's template.

Template text is removed. Every other block is weighted by its slot's average text length across the host's pages, so
even a one-line article outweighs a long sidebar. The element where that weight is concentrated is taken as the article.
"""

from collections import Counter
from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfmark.llm.html_pages import (
    FURNITURE,
    HEADING_TAGS,
    NAMED_LIKE_FURNITURE,
    TextBlock,
    Page,
)
from shelfmark.llm.html_templates import apply_per_host, with_host

_WRAPPER_TAGS = {
    "article",
    "center",
    "div",
    "form",
    "main",
    "section",
    "table",
    "tbody",
    "td",
    "tr",
}
# A wrapper with more than this fraction of its parent's weight is assumed to contain the whole article.
_DOMINANT_SHARE = 0.6
# Weight multiplier for template text and text in records when locating the article.
_DISCOUNT = 0.05
# A container with less than this fraction of its text outside links is treated as a menu.
_MENU_SHARE = 0.2


def extract_text(pages: DataFrame, templates: DataFrame) -> DataFrame:
    """Return (page_id, url, text, n_chars) for each row, with the article's blocks in page order, one per line.

    Character references are decoded and runs of ASCII whitespace collapse to one space. Null html and pages without an
    article yield empty text. If the host has no template or the url is null, extraction uses only the page's own text
    and markup. Duplicate rows are preserved, and other columns are ignored.
    """
    pages_with_host = with_host(pages.select("page_id", "url", "html"))
    extracted = apply_per_host(
        pages_with_host, "html", templates, main_text, "text string"
    )
    return extracted.select(
        "page_id", "url", "text", F.length("text").cast("bigint").alias("n_chars")
    )


def main_text(markup: str | None, template: dict[int, dict]) -> str:
    """Extract the article text from one page, given its template entries keyed by token."""
    page = Page(markup or "")
    roles = [element.role for element in page.elements]
    is_boilerplate = _flag_boilerplate(page)
    record_roles = {
        role for role in roles if role in template and template[role]["is_record"]
    }
    in_record = _propagate_to_descendants(
        page,
        lambda i: roles[i] in record_roles
        and page.elements[i].tag in ("article", "div", "li"),
    )
    blocks = [block for block in page.blocks if not is_boilerplate[block.element]]
    slot_blocks = [block for block in blocks if block.token not in template]
    blocks_per_role = Counter(roles[block.element] for block in slot_blocks)

    def get_weight(block: TextBlock) -> float:
        role = roles[block.element]
        if block.token in template:
            return _DISCOUNT * block.plain_chars
        expected_chars = (
            template[role]["slot_chars"] / blocks_per_role[role]
            if role in template
            else block.plain_chars
        )
        return expected_chars * (_DISCOUNT if in_record[block.element] else 1)

    root = _find_article(
        page, _sum_over_subtrees(page, blocks, get_weight), slot_blocks
    )
    in_article = _propagate_to_descendants(page, lambda i: i == root)
    is_menu = _flag_menus(page, blocks, root)
    content = [
        block
        for block in blocks
        if in_article[block.element] and not is_menu[block.element]
    ]
    selected = [block for block in content if block.token not in template]
    # When several pages share the same article, its text can be misclassified as template text.
    template_chars = sum(
        block.plain_chars for block in content if block.token in template
    )
    if page.elements[root].tag == "article" and template_chars > sum(
        map(get_weight, selected)
    ):
        selected = content

    # Drop trailing records after the body text, since they are comments or teasers.
    if any(
        not in_record[block.element]
        and page.elements[block.element].tag not in HEADING_TAGS
        for block in selected
    ):
        while in_record[selected[-1].element]:
            selected.pop()
    if selected and not any(
        page.elements[block.element].tag == "h1" for block in selected
    ):
        selected[:0] = [
            block
            for block in slot_blocks
            if block.element < root and page.elements[block.element].tag == "h1"
        ][-1:]
    return "\n".join(block.text for block in selected)


def _sum_over_subtrees(
    page: Page, blocks: Iterable[TextBlock], get_value: Callable[[TextBlock], float]
) -> list[float]:
    """Sum ``get_value`` over the blocks in each element's subtree."""
    totals = [0] * len(page.elements)
    for block in blocks:
        totals[block.element] += get_value(block)
    for i in range(len(totals) - 1, 0, -1):
        totals[page.elements[i].parent] += totals[i]
    return totals


def _propagate_to_descendants(
    page: Page, predicate: Callable[[int], bool]
) -> list[bool]:
    """Flag each element that satisfies ``predicate`` or has an ancestor that does."""
    flags = [predicate(0)]
    for i, element in enumerate(page.elements[1:], 1):
        flags.append(flags[element.parent] or predicate(i))
    return flags


def _flag_boilerplate(page: Page) -> list[bool]:
    """Flag boilerplate elements based on their markup. A class or id alone is not enough to flag the main wrapper."""
    elements = page.elements
    in_article = _propagate_to_descendants(
        page, lambda i: elements[i].tag in ("article", "main")
    )
    char_counts = _sum_over_subtrees(page, page.blocks, lambda block: block.plain_chars)
    h1_counts = _sum_over_subtrees(
        page, page.blocks, lambda block: elements[block.element].tag == "h1"
    )

    def is_boilerplate(i: int) -> bool:
        if elements[i].hint == NAMED_LIKE_FURNITURE:
            return not (h1_counts[i] and 2 * char_counts[i] > char_counts[0])
        return elements[i].hint == FURNITURE

    flags = _propagate_to_descendants(page, is_boilerplate)
    page_level_flags = _propagate_to_descendants(
        page, lambda i: is_boilerplate(i) and not in_article[elements[i].parent]
    )
    # Treat an article's own header as boilerplate, but keep the h1 inside it.
    return [
        page_level_flags[i] if element.tag == "h1" else flags[i]
        for i, element in enumerate(elements)
    ]


def _flag_menus(page: Page, blocks: list[TextBlock], root: int) -> list[bool]:
    """Flag elements in containers with multiple links and high link density, from the article root onward."""
    link_counts = _sum_over_subtrees(page, blocks, lambda block: block.links)
    text_margin = _sum_over_subtrees(
        page, blocks, lambda block: block.plain_chars - _MENU_SHARE * len(block.text)
    )
    prose_tags = ("article", "p", *HEADING_TAGS)
    return _propagate_to_descendants(
        page,
        lambda i: i >= root
        and link_counts[i] > 1
        and text_margin[i] < 0
        and page.elements[i].tag not in prose_tags,
    )


def _find_article(
    page: Page, weights: list[float], slot_blocks: list[TextBlock]
) -> int:
    """Return the index of the article's root element.

    Prefer a high-weight <article>; otherwise descend through wrappers that each hold most of their parent's weight.
    """
    elements = page.elements
    h1_counts = _sum_over_subtrees(
        page, slot_blocks, lambda block: elements[block.element].tag == "h1"
    )
    candidates = [
        i for i, element in enumerate(elements) if element.tag in ("article", "main")
    ]
    candidates = [i for i in candidates if h1_counts[i] or 4 * weights[i] > weights[0]]
    root = max(
        candidates,
        key=lambda i: (h1_counts[i] > 0, elements[i].tag == "article", weights[i]),
        default=0,
    )

    children = [[] for _ in elements]
    for i, element in enumerate(elements[1:], 1):
        children[element.parent].append(i)
    slot_elements = {block.element for block in slot_blocks}
    while elements[root].tag != "article" and children[root]:
        best_child = max(children[root], key=weights.__getitem__)
        child_tags = {elements[i].tag for i in children[root] if i in slot_elements}
        has_own_text = bool(child_tags & HEADING_TAGS) and (
            "p" in child_tags or not children[best_child]
        )
        has_repeated_role = any(
            elements[i].role == elements[best_child].role
            for i in children[root]
            if i != best_child
        )
        is_wrapper = elements[best_child].tag in (
            ("td", "tr") if has_repeated_role else _WRAPPER_TAGS
        )
        if (
            has_own_text
            or not is_wrapper
            or weights[best_child] <= _DOMINANT_SHARE * weights[root]
        ):
            break
        root = best_child
    return root
