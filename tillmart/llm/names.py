"""Boilerplate features and prior weights from an element's tag name, classes, id and role.

The same word yields a different kind of feature depending on the element and the rest of the label:

- *name*: the whole label of a container, as in "cookie-banner";
- *hint*: a word among unknown words in a container's label, as in "dfp-ad--inline";
- *part*: the same on a paragraph or inline element, as in "market-share";
- *title*, *phrase* and *data*: the whole label of a heading, of inline text, and of a table or code
  respectively. A container named "cookies" is a banner, but on a heading the word is a topic;
- *mention*: a word that only describes the page, as in "has-sidebar", or repeats a heading.
"""

import re
from functools import lru_cache

from tillmart.llm.markup import HEADINGS, INLINE_ELEMENTS, Element

type Clues = frozenset[str]

# Tag names, and words in a class, id or role, that usually indicate boilerplate.
_BOILERPLATE_ELEMENTS = frozenset(
    "aside button dialog footer form header menu nav select svg".split()
)
# These are content: a quotation's footer cites its source, a heading's button toggles its section.
_CONTENT_ANCESTORS = {"footer": ("blockquote", "figure"), "button": HEADINGS}
_ADVERT_WORDS = frozenset(
    "ad ads adsbygoogle advert advertisement advertising adverts outbrain promo sponsor sponsored "
    "taboola".split()
)
_COMMENT_WORDS = frozenset("comment comments disqus replies reply".split())
# Even on a heading or among unknown words, these indicate boilerplate more often than a topic.
_STRONG_BOILERPLATE_WORDS = (_ADVERT_WORDS | _COMMENT_WORDS).union(
    "addthis breadcrumb breadcrumbs crumbs newsletter related share sharedaddy sharethis "
    "subscribe".split()
)
# These are topics on a heading, but boilerplate on a container even among unknown words.
_WIDGET_WORDS = _STRONG_BOILERPLATE_WORDS.union(
    "footer modal nav navbar navigation pager pagination popup recommended sharing sidebar".split()
)
_BOILERPLATE_WORDS = (_BOILERPLATE_ELEMENTS | _WIDGET_WORDS).union(
    "alertdialog banner complementary consent contentinfo cookie cookies copyright foot gdpr legal "
    "login logo masthead notice respond tags toolbar".split()
)
# Words that only describe a container's position or structure and don't change a label's meaning.
_LAYOUT_WORDS = frozenset(
    "area article articles bar block body bottom box buttons card container content desktop div "
    "embed entry gpt holder icons inline inner item items leaderboard left links list main mobile "
    "module outer page panel post posts primary rail reader right section secondary signup site "
    "slot social sticky stories thread tools top unit user widget wrap wrapper".split()
)
# Common classes for hidden elements. Matched exactly, as "overflow-hidden" and the like don't hide.
_HIDDEN_LABELS = frozenset(
    "hidden is-hidden screen-reader-text sr-only visually-hidden visuallyhidden".split()
)
_KNOWN_WORDS = _BOILERPLATE_WORDS | _LAYOUT_WORDS
_COMPOUND_WORD_PATTERN = re.compile("({0})({0})".format("|".join(sorted(_KNOWN_WORDS))))
_WORD_PATTERN = re.compile("[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_MODIFIER_LABEL_PATTERN = re.compile(
    r"^(category|tag) |\b(has|no|with|without) | (allowed|closed|disabled|enabled|free|open)$"
)

# Log-odds of being content. -16 outweighs being inside the marked-up article; -6 does not.
NAME_PRIOR_WEIGHTS = {
    **{
        f"{kind}={word}": -6.0
        for kind in ("hint", "part")
        for word in _BOILERPLATE_WORDS
    },
    **{f"name={word}": -16.0 for word in _BOILERPLATE_WORDS},
    **{f"hint={word}": -16.0 for word in _WIDGET_WORDS},
    **{
        f"title={word}": -16.0
        for word in (*_STRONG_BOILERPLATE_WORDS, "logo", "masthead")
    },
    **{f"phrase={word}": -16.0 for word in _ADVERT_WORDS},
    "hidden": -16.0,
}


def extract_name_features(element: Element, whole: str = "name") -> Clues:
    """Return a feature per word in the element's labels. Whole-label matches get kind ``whole``."""
    name = (
        "p"
        if element.parent.name in _CONTENT_ANCESTORS.get(element.name, ())
        else element.name
    )
    section_id = element.anchor if is_section(element) else ""
    return _build_features(name, element.labels, section_id, whole)


def is_ambiguous_feature(feature: str) -> bool:
    """Return whether a feature could also describe an article body's layout or legal topic."""
    kind, _, word = feature.partition("=")
    is_partial = kind in ("hint", "part") and word not in _COMMENT_WORDS
    return is_partial or word in ("copyright", "legal")


def is_section(element: Element) -> bool:
    """Return whether the element is a section, by tag name or (as before HTML5) by class."""
    return element.name == "section" or "section" in element.labels


def is_slug_of(label: str, text: str) -> bool:
    """Return whether both have the same words ignoring case, like a heading and its derived id."""
    return _WORD_PATTERN.findall(label.lower()) == _WORD_PATTERN.findall(text.lower())


@lru_cache(maxsize=4096)
def _build_features(
    name: str, labels: tuple[str, ...], section_id: str, whole: str
) -> Clues:
    if name in ("html", "body"):
        return frozenset()
    features = {f"name={name}"} if name in _BOILERPLATE_ELEMENTS else set()
    is_container = whole == "name" and name != "p" and name not in INLINE_ELEMENTS
    # Treat a custom element's tag name as an additional label.
    for label in (*labels, name) if "-" in name else labels:
        if label in _HIDDEN_LABELS:
            features.add("hidden")
            continue
        words = _words(label)
        # Labels on headings or data, section ids and free-text labels describe a topic.
        is_topical = (
            name in HEADINGS or whole == "data" or label == section_id or " " in label
        )
        if len(words) == 1 or _KNOWN_WORDS.issuperset(words):
            kind = whole
        elif is_topical or _MODIFIER_LABEL_PATTERN.search(" ".join(words)):
            kind = "mention"
        else:
            kind = "hint" if is_container else "part"
        features.update(f"{kind}={word}" for word in words)
    return frozenset(features)


def _words(label: str) -> list[str]:
    tokens = (
        token
        for token in re.findall("[A-Za-z0-9]+", label)
        if not _is_generated_hash(token)
    )
    words = (word.lower() for token in tokens for word in _WORD_PATTERN.findall(token))
    return [part for word in words for part in _split(word)]


def _is_generated_hash(token: str) -> bool:
    """Return whether the token looks like a hash ("9ad0e1", "kAdXy"), whose words are spurious."""
    words = _WORD_PATTERN.findall(token)
    has_fragments = any(
        len(word) < 3 and word.lower() not in _KNOWN_WORDS for word in words
    )
    return bool(re.search(r"\d\D", token)) or (len(words) > 1 and has_fragments)


def _split(word: str) -> tuple[str, ...]:
    compound = word not in _KNOWN_WORDS and _COMPOUND_WORD_PATTERN.fullmatch(word)
    return compound.groups() if compound else (word,)
