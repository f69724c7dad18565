"""Features for classifying each token of a page as article content or boilerplate.

*Context* features describe a token's position: inside or outside the element marked as the article,
above or below the title, and the ``names`` of its enclosing containers. *Form* features describe
the token itself: its tag, or for text, its block type. Each feature has a prior weight, which is
then refined by training on labelled pages. The names of an element that wraps the article describe
the whole page, so they are not used as features.
"""

from array import array
from bisect import bisect
from collections import Counter, defaultdict
from collections.abc import Callable, Iterator, Sequence
from functools import cached_property, lru_cache
from itertools import accumulate

from tillmart.llm.markup import HEADINGS, INLINE_ELEMENTS, Element, Page, Token
from tillmart.llm.names import (
    NAME_PRIOR_WEIGHTS,
    Clues,
    is_ambiguous_feature,
    is_section,
    is_slug_of,
    extract_name_features,
)

_TABLE_PART_TAGS = frozenset("tbody td tfoot th thead tr".split())
# Separators between the links of a menu bar or breadcrumb trail.
_SEPARATORS = frozenset("| / > · • » ›".split())
# A section's leading heading must start within this many tokens.
_OPENING_TOKENS = 12
# Maximum word count of the lead: the summary and byline between the title and the body.
_LEAD_WORDS = 50

# Prior weights, as log-odds of being content. All other features default to 0.
_INITIAL_WEIGHTS = {
    "zone=inside": 8.0,
    "zone=unmarked": 4.0,
    "zone=outside": -4.0,
    "above title": -12.0,
    "list of links": -6.0,
    **NAME_PRIOR_WEIGHTS,
    **{
        f"tag={name}": -5.0
        for name in "article body div head html main section".split()
    },
    **{f"tag={name}": -3.0 for name in ("a", "li")},
    "link": -5.0,
}
INSIDE, _OUTSIDE, _UNMARKED = (
    frozenset([f"zone={z}"]) for z in ("inside", "outside", "unmarked")
)
_ABOVE_TITLE = frozenset(["above title"])
_LIST_OF_LINKS = frozenset(["list of links"])


class _WordCounter:
    """Counts the words of a page whose immediate element satisfies ``predicate``."""

    def __init__(self, page: Page, predicate: Callable[[Element], bool]) -> None:
        word_counts = (
            token.n_words and predicate(token.element) * token.n_words
            for token in page.tokens
        )
        self._before = array("q", accumulate(word_counts, initial=0))

    def __call__(self, element: Element) -> int:
        return self.between(element.first, element.end)

    def between(self, start: int, end: int) -> int:
        return self._before[end] - self._before[start]

    def opening(self, element: Element) -> int:
        """Return the index of the element's first token with counted words, which must exist."""
        return bisect(self._before, self._before[element.first]) - 1


class _PageOutline:
    """Word counts and titles of a page, with boilerplate identified by prior name weights."""

    def __init__(self, page: Page) -> None:
        self._page = page
        self.furniture: set[Element] = set()
        for element in page.elements:
            if (
                element.parent in self.furniture
                or first_guess(_element_features(element)) < 0
            ):
                self.furniture.add(element)
        self.words = _WordCounter(page, lambda _: True)
        self.title_words = _WordCounter(page, lambda element: element.block == "h1")
        self.plain_words = _WordCounter(
            page, lambda element: element not in self.furniture
        )
        titles = (element for element in page.elements if element.name == "h1")
        self.plain_titles = [
            e for e in titles if e not in self.furniture or "headline" in e.labels
        ]

    @cached_property
    def body_words(self) -> _WordCounter:
        return _WordCounter(self._page, lambda element: element.block not in HEADINGS)

    @cached_property
    def lead_words(self) -> _WordCounter:
        excluded_blocks = HEADINGS | {"figcaption"}
        return _WordCounter(
            self._page,
            lambda e: e.block not in excluded_blocks and e not in self.furniture,
        )

    @cached_property
    def unlinked_words(self) -> _WordCounter:
        return _WordCounter(self._page, lambda element: not element.in_link)

    @cached_property
    def title(self) -> Element | None:
        """The only ``h1`` that is not a link, provided it precedes most non-boilerplate words."""
        titles = [
            element for element in self.plain_titles if self.unlinked_words(element)
        ]
        if len(titles) != 1:
            return None
        n_above = self.plain_words.between(0, titles[0].first)
        return titles[0] if 2 * n_above < self.plain_words(self._page.root) else None

    def title_above(self, element: Element) -> Element | None:
        """Return the title if the element directly follows it and has no leading heading."""
        if self.title_words(element) or not self.words(element) or not self.title:
            return None
        is_adjacent = self.words.between(self.title.end, element.first) == 0
        return (
            self.title
            if is_adjacent and self.opening_heading(element) is None
            else None
        )

    def opening_heading(self, element: Element) -> int | None:
        """Return the token index of a non-empty element's first words, if they are in a heading."""
        index = self.words.opening(element)
        return index if self._page.tokens[index].element.block in HEADINGS else None


@lru_cache(maxsize=4096)
def first_guess(clues: Clues) -> float:
    """Return the total prior weight of the features in ``clues``, before any training."""
    return sum(_INITIAL_WEIGHTS.get(feature, 0.0) for feature in clues)


def find_article_element(page: Page, markers: Sequence[str]) -> Element | None:
    """Find the article element by matching tag names, classes and ids against ``markers``.

    Teasers and comments use the same markers, so the element must contain or follow the page title,
    or else hold a large share of the text. Candidates are ranked by having a title, then by marker
    order, then by word count.
    """
    marker_ranks = {
        element: rank
        for rank, marker in reversed(list(enumerate(markers)))
        for element in page.elements
        if element.name == marker or marker in element.labels
    }
    if not marker_ranks:
        return None
    outline = _PageOutline(page)

    def has_enough_text(element: Element) -> bool:
        n_outside = outline.plain_words(page.root) - outline.plain_words(element)
        if element in outline.furniture:
            return outline.words(element) > n_outside and not outline.plain_titles
        return 2 * outline.words(element) > n_outside

    def sort_key(element: Element) -> tuple[bool, int, int, int]:
        has_title = outline.title_words(element) or outline.title_above(element)
        return (
            not has_title,
            marker_ranks[element],
            -outline.words(element),
            element.first,
        )

    candidates = [
        element
        for element in marker_ranks
        if outline.title_words(element) or has_enough_text(element)
    ]
    return min(candidates, key=sort_key, default=None)


def extract_token_features(
    page: Page, article: Element | None
) -> Iterator[tuple[Clues, Clues]]:
    """Yield each token's context and form features. Tags use their parent element's context."""
    outline = _PageOutline(page)
    contexts = _context_features(page, outline, article)
    title_start = outline.title.first if not article and outline.title else 0
    follows_title = False
    for index, token in enumerate(page.tokens):
        context = contexts[token.element.parent if token.tag else token.element]
        if index < title_start:
            context |= _ABOVE_TITLE
        if token.n_words:
            follows_title = token.element.block in HEADINGS
        yield context, _token_form_features(token, INSIDE <= context, follows_title)


def _context_features(
    page: Page, outline: _PageOutline, article: Element | None
) -> dict[Element, Clues]:
    """Map each element to its zone and the name features of itself and its ancestors."""
    wraps_article = _make_article_predicate(page, outline, article)
    kinds = _classify_elements(page)
    article_parts = (article, outline.title_above(article)) if article else ()
    body = _find_body_containers(page, outline, article or page.root)
    link_lists = _find_link_lists(page, outline)
    contexts = {page.root: _OUTSIDE if article else _UNMARKED}
    for element in page.elements:
        context, features = contexts[element.parent], extract_name_features(
            element, kinds.get(element, "name")
        )
        if element in link_lists:
            features |= _LIST_OF_LINKS
        if element in article_parts:
            context = INSIDE
        elif not features <= context and not wraps_article(element):
            context |= {
                f for f in features if not (element in body and is_ambiguous_feature(f))
            }
        contexts[element] = context
    return contexts


def _find_body_containers(
    page: Page, outline: _PageOutline, root: Element
) -> set[Element]:
    """Find containers under ``root`` that are named like boilerplate but hold the article body.

    They share the same labels, start right after the lead, and together hold most of the text.
    """
    containers_by_labels = defaultdict(list)
    for element in page.elements:
        is_within = root.first <= element.first < root.end
        if (
            is_within
            and element in outline.furniture
            and first_guess(_element_features(element)) < 0
        ):
            group = containers_by_labels[element.labels]
            if not group or group[-1].end <= element.first:
                group.append(element)
    threshold = max(outline.unlinked_words(root) // 2, _LEAD_WORDS)
    large_groups = [
        group
        for group in containers_by_labels.values()
        if sum(map(outline.unlinked_words, group)) > threshold
    ]
    return {
        container
        for group in large_groups
        if outline.lead_words.between(root.first, group[0].first) <= _LEAD_WORDS
        for container in group
    }


def _find_link_lists(page: Page, outline: _PageOutline) -> set[Element]:
    """Find lists and menu bars that contain only links and separators."""
    n_separators = Counter(
        token.element for token in page.tokens if token.text.strip() in _SEPARATORS
    )
    lists = (element for element in page.elements if element.name in ("ol", "ul"))
    return {
        e
        for e in (*n_separators, *lists)
        if outline.words(e) > outline.unlinked_words(e) == n_separators[e]
    }


def _element_features(element: Element) -> Clues:
    return extract_name_features(
        element, "title" if element.block in HEADINGS else "name"
    )


def _classify_elements(page: Page) -> dict[Element, str]:
    """Classify labelled elements that are not layout containers as "title", "phrase" or "data"."""
    data_tables = {
        _enclosing_table(element) for element in page.elements if element.name == "th"
    }
    kinds = {}
    for element in page.elements:
        if not element.labels:
            continue
        is_inline = element.name in INLINE_ELEMENTS
        is_code = is_inline and (
            element.block == "pre" or element.parent.name == "code"
        )
        if is_code or (
            element.name in _TABLE_PART_TAGS
            and _enclosing_table(element) in data_tables
        ):
            kinds[element] = "data"
        elif _is_title(page, element):
            kinds[element] = "title"
        elif is_inline and _is_within_sentence(page, element):
            kinds[element] = "phrase"
    return kinds


def _enclosing_table(element: Element) -> Element:
    for tags in (("td", "th"), ("tr",), ("tbody", "tfoot", "thead")):
        element = element.parent if element.name in tags else element
    return element


def _is_title(page: Page, element: Element) -> bool:
    """Return whether the element is a heading, or a section named after its leading heading."""
    if not is_section(element):
        return element.block in HEADINGS
    leading_tokens = page.tokens[
        element.first : min(element.first + _OPENING_TOKENS, element.end)
    ]
    first_text = next((token for token in leading_tokens if token.n_words), None)
    if first_text is None or first_text.element.block not in HEADINGS:
        return False
    return any(is_slug_of(label, first_text.text) for label in element.labels)


def _is_within_sentence(page: Page, element: Element) -> bool:
    adjacent_indices = (
        i for i in (element.first - 1, element.end) if 0 <= i < len(page.tokens)
    )
    return any(page.tokens[i].n_words for i in adjacent_indices)


def _make_article_predicate(
    page: Page, outline: _PageOutline, article: Element | None
) -> Callable[[Element], bool]:
    words = outline.words
    title_words = outline.title_words
    if not article:
        if outline.title and outline.lead_words(page.root) > _LEAD_WORDS:
            return lambda _: False  # The article is outside all boilerplate elements.
        return lambda element: title_words(element) > 0 and 2 * words(element) > words(
            page.root
        )
    body_words = outline.body_words
    heading_index = outline.opening_heading(article)

    def wraps_article(element: Element) -> bool:
        if not article.first <= element.first < article.end:
            return element.first <= article.first < element.end
        if element.name == "header" and element.parent.name == "section":
            return True
        has_heading = (
            heading_index is not None and element.first <= heading_index < element.end
        )
        return (
            has_heading
            or title_words(element) > 0
            or body_words(element) == body_words(article)
        )

    return wraps_article


def _token_form_features(token: Token, is_marked: bool, follows_title: bool) -> Clues:
    element = token.element
    if token.tag:
        # Tags between a heading and its text get their own feature so they don't separate the two.
        kind = "tag after title" if follows_title else f"tag={element.name}"
        return _form_features(kind, False, is_marked)
    return _form_features(f"block={element.block}", element.in_link, is_marked)


@lru_cache(maxsize=4096)
def _form_features(kind: str, in_link: bool, is_marked: bool) -> Clues:
    """Build form features, prefixed inside the article, where lists and links weigh differently."""
    features = (kind, "link") if in_link else (kind,)
    return frozenset(
        f"marked {feature}" if is_marked else feature for feature in features
    )
