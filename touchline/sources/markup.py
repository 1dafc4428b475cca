"""Minimal HTML parser for finding elements and text, tolerant of malformed or truncated pages."""

import html
import re

_MARKUP_PATTERN = re.compile(
    r"""(<(?: !--.*?(?:-->|\Z)
            | (?i:script(?=[\s/>])(?:[^<]++|<(?!/script[\s/>]))*+)[^>]*+>?
            | (?i:style(?=[\s/>])(?:[^<]++|<(?!/style[\s/>]))*+)[^>]*+>?
            | [A-Za-z](?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+>?
            | [/!?][^>]*+>? ))""",
    re.ASCII | re.DOTALL | re.VERBOSE,
)
_TAG_NAME_PATTERN = re.compile(r"<(/?)([A-Za-z][^\s/>]*)")
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/>]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]*)))?"""
)
_CLASS_TOKEN_PATTERN = re.compile(r"\S+", re.ASCII)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)


class TagCache(dict):
    """Bounded cache of parsed tags. Sites repeat the same tags, so most lookups are cache hits."""

    def __missing__(self, tag: str) -> tuple:
        if len(self) > 20_000:
            self.clear()
        return (
            self.setdefault(tag, _parse_tag(tag)) if len(tag) < 500 else _parse_tag(tag)
        )


class Page:
    """An HTML page stored as a flat list of tags. Elements are identified by opening tag index.

    Supported selectors are `tag`, `.class`, `tag.class` and `attribute=value`. Comment and script
    contents are ignored, and an unclosed element ends with its parent or the page.
    """

    ROOT = -1

    def __init__(self, markup: str, cache: TagCache):
        tokens = _MARKUP_PATTERN.split(markup)
        self.texts = tokens[::2]
        self.tags = [cache[tag] for tag in tokens[1::2]]
        self.ends = ends = [len(self.tags)] * len(self.texts)
        stack, open_counts = [], {}
        for index, (name, depth_delta, _, _) in enumerate(self.tags):
            if depth_delta > 0:
                stack.append((name, index))
                open_counts[name] = open_counts.get(name, 0) + 1
                continue
            ends[index] = index
            while depth_delta and open_counts.get(name):
                open_name, element = stack.pop()
                open_counts[open_name] -= 1
                ends[element] = index
                if open_name == name:
                    break

    def all(self, ancestor: int, selector: str) -> list[int]:
        tags = self.tags
        return [
            i
            for i in range(ancestor + 1, self.ends[ancestor])
            if selector in tags[i][2]
        ]

    def first(self, ancestor: int | None, selector: str) -> int | None:
        if ancestor is not None:
            for element in range(ancestor + 1, self.ends[ancestor]):
                if selector in self.tags[element][2]:
                    return element
        return None

    def children(self, parent: int, selector: str) -> list[int]:
        matches, element = [], parent + 1
        while element < self.ends[parent]:
            if selector in self.tags[element][2]:
                matches.append(element)
            element = self.ends[element] + 1
        return matches

    def text(self, element: int | None) -> str | None:
        if element is None:
            return None
        text_nodes = self.texts[element + 1 : self.ends[element] + 1]
        text = "".join(text_nodes)
        return "".join(map(_unescape_html, text_nodes)) if "&" in text else text

    def link(self, element: int | None) -> str | None:
        return None if element is None else self.tags[element][3]


def _unescape_html(text: str) -> str:
    try:
        return html.unescape(text)
    except ValueError:
        # Character references with thousands of digits exceed Python's int conversion limit.
        return html.unescape(
            re.sub(r"&#[0-9]{99,};?", "\N{REPLACEMENT CHARACTER}", text)
        )


def _parse_tag(tag: str) -> tuple[str, int, frozenset, str | None]:
    """Parse a tag into its name, depth change (1, 0 or -1), matching selectors and `href`."""
    name_match = _TAG_NAME_PATTERN.match(tag)
    name = name_match[2].lower() if name_match and tag.endswith(">") else ""
    if name in ("", "script", "style"):
        return name, 0, frozenset(), None
    if name_match[1]:
        return name, -1, frozenset(), None
    attributes = {}
    for key, *value_groups in _ATTRIBUTE_PATTERN.findall(tag, name_match.end()):
        attributes.setdefault(key.lower(), _unescape_html("".join(value_groups)))
    selectors = [name, *(f"{key}={value}" for key, value in attributes.items())]
    for class_name in _CLASS_TOKEN_PATTERN.findall(attributes.get("class", "")):
        selectors += [f".{class_name}", f"{name}.{class_name}"]
    is_self_closing = name in _VOID_TAGS or tag.endswith(
        ('"/>', "'/>", " />", f"<{name_match[2]}/>")
    )
    return (
        name,
        0 if is_self_closing else 1,
        frozenset(selectors),
        attributes.get("href"),
    )
