"""Extraction over a table of HTML pages.

Spark's XPath functions need well-formed XML, and stored pages rarely are: unclosed
``p`` and ``li``, void elements, stray end tags, entities, script text holding markup,
pages cut off mid-way.  One Arrow-batched step (:func:`tidy_html`) rewrites each page as
well-formed XHTML using the standard library's HTML tokenizer.  Any XPath can then be
evaluated on it by Spark's own ``xpath`` family.

The jobs read a few fields from each of very many pages.  For them :func:`read_fields` and
:func:`extract_records` take the fields out in the same Arrow-batched step, so that a page is
parsed once however many fields are asked for, and only the fields leave the step.

:func:`extract_fields` takes any XPath: it composes ``concat(boolean(p1), SEP, string(p1), ...)``
expressions, so that many one-value fields share one evaluation.
"""

from __future__ import annotations

import re
import sys
from collections.abc import Callable, Mapping
from html import unescape
from html.parser import HTMLParser
from xml.etree import ElementTree

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pagetables.functions.text import trim_ws

# Elements that never have content in HTML.
VOID_ELEMENTS = frozenset(
    "area base basefont br col command embed frame hr img input isindex keygen link meta param source track wbr".split()
)
# Elements that belong in <head> when they come before any body content.
HEAD_ELEMENTS = frozenset("base link meta script style title noscript".split())
# For an element being opened, the currently open elements it implicitly closes.
_BLOCK_CLOSES_P = frozenset(
    "address article aside blockquote center dd details dialog dir div dl dt fieldset figcaption figure "
    "footer form h1 h2 h3 h4 h5 h6 header hgroup hr li main menu nav ol p pre section table ul".split()
)
_CLOSES_P, _CLOSES_NOTHING = frozenset({"p"}), frozenset()
IMPLIED_END = {
    "li": frozenset({"li", "p"}),
    "dt": frozenset({"dt", "dd", "p"}),
    "dd": frozenset({"dt", "dd", "p"}),
    "tr": frozenset({"tr", "td", "th"}),
    "td": frozenset({"td", "th"}),
    "th": frozenset({"td", "th"}),
    "option": frozenset({"option"}),
    "thead": frozenset({"tbody", "tfoot", "tr", "td", "th"}),
    "tbody": frozenset({"thead", "tbody", "tfoot", "tr", "td", "th"}),
    "tfoot": frozenset({"thead", "tbody", "tr", "td", "th"}),
}

_XML_NAME = re.compile(r"^[A-Za-z_][A-Za-z0-9_.\-]*$")
_XML_ILLEGAL = re.compile("[\x00-\x08\x0b\x0c\x0e-\x1f\ud800-\udfff￾￿]")
_XML_UNUSUAL = re.compile(f"\r|{_XML_ILLEGAL.pattern}")
_TO_ESCAPE = re.compile(f"[&<>]|{_XML_ILLEGAL.pattern}")

# The tidy step runs in Python workers; shipping this module's code with each task means
# executors need no installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Field separator inside one composed XPath result.  It is illegal in XML 1.0, so
# tidy_html never lets it into a document and it cannot occur in extracted text.
SEP = "\x1f"


def _esc_text(s: str) -> str:
    if not _TO_ESCAPE.search(s):
        return s
    s = _XML_ILLEGAL.sub("", s)
    return s.replace("&", "&amp;").replace("<", "&lt;").replace(">", "&gt;")


def _esc_attr(s: str) -> str:
    return _esc_text(s).replace('"', "&quot;").replace("\n", "&#10;").replace("\t", "&#9;")


# Elements that end an item's reach: a new item closes an earlier one up to these.
_ITEM_LISTS = {"li": {"ul", "ol"}, "td": {"table"}, "th": {"table"}, "tr": {"table"}}

# Marked sections other than CDATA hold nothing to show, and the tokenizer refuses unknown ones.
_ODD_SECTION = re.compile(r"<!\[(?!CDATA\[)[^>]*>")

# Most pages hold only tags written plainly.  Splitting those pages at their tags gives the same
# tokens as the standard tokenizer in a fraction of the time.
_TAGS = re.compile(r"(<[^<>]*>)")
_PLAIN_TAG = re.compile(
    r"""<(/?)([a-zA-Z][a-zA-Z0-9]*)((?:[ \t\r\n]+[a-zA-Z][a-zA-Z0-9_:.-]*=(?:"[^"]*"|'[^']*'))*)[ \t\r\n]*(/?)>""")
_PLAIN_ATTRIBUTE = re.compile(r"""([a-zA-Z][a-zA-Z0-9_:.-]*)=(?:"([^"]*)"|'([^']*)')""")
_NOTHING_SHOWN = re.compile(r"<!(?:--[^<>]*--|doctype[^<>]*)>", re.I)
_MOST_TAGS_KEPT = 5_000
_tags_seen: dict[str, tuple | None] = {}


def _plain_tag(source: str) -> tuple | None:
    """(kind, name, attributes) of a plainly written tag, None for any other; kind is '', '/' (end), 'empty' or '!'."""
    if source in _tags_seen:
        return _tags_seen[source]
    found, tag = _PLAIN_TAG.fullmatch(source), None
    if found:
        ends, name, attributes, empty = found.groups()
        if not (ends and (attributes or empty)):
            tag = ("/" if ends else "empty" if empty else "", name.lower(), [
                (m[1].lower(), unescape(m[2] or m[3] or "")) for m in _PLAIN_ATTRIBUTE.finditer(attributes)])
    elif _NOTHING_SHOWN.fullmatch(source):
        tag = ("!", "", [])
    if len(_tags_seen) >= _MOST_TAGS_KEPT:
        _tags_seen.clear()
    _tags_seen[source] = tag
    return tag


class _Tidier(HTMLParser):
    """Streams HTML tokens into well-formed XHTML under a single ``html`` root."""

    def __init__(self, record_tag: str | None = None):
        super().__init__(convert_charrefs=True)
        self.out: list[str] = ["<html>"]
        self.stack: list[str] = ["html"]
        self.seen_body = False
        self.record_tag = record_tag
        self.records: list[str] = []
        self._rec_depth: int | None = None
        self._rec_start = 0

    def feed_plain(self, html: str) -> bool:
        """Handle a page that holds only plainly written tags; False, with a part handled, if it holds others."""
        pieces = _TAGS.split(html)
        tags = [_plain_tag(source) for source in pieces[1::2]]
        return None not in tags and html.count("<") == len(tags) and self.feed_pieces(pieces, tags)

    def feed_pieces(self, pieces: list[str], tags: list[tuple]) -> bool:
        """Handle texts and plain tags in turn; False if an element whose content is no markup stays open."""
        raw = None  # the element whose content is no markup, while it is open
        for at, (kind, name, attributes) in enumerate(tags):
            text = pieces[2 * at]
            if raw:
                self.handle_data(text)
                if kind != "/" or name != raw:
                    self.handle_data(pieces[2 * at + 1])
                    continue
                raw = None
            elif text:
                self.handle_data(unescape(text))
            if kind == "/":
                self.handle_endtag(name)
            elif kind == "empty":
                self.handle_startendtag(name, attributes)
            elif not kind:
                self.handle_starttag(name, attributes)
                raw = name if name in self.CDATA_CONTENT_ELEMENTS else None
        if not raw:
            self.handle_data(unescape(pieces[-1]))
        return not raw

    # -- structure ------------------------------------------------------------------
    def _open(self, tag: str, attrs) -> None:
        start = f"<{tag}>"
        if attrs:
            parts = [tag]
            seen = set()
            for name, value in attrs:
                if not name or not _XML_NAME.match(name) or name in seen or name.startswith("xml"):
                    continue
                seen.add(name)
                parts.append(f'{name}="{_esc_attr(value or "")}"')
            start = "<" + " ".join(parts) + ">"
        if self.record_tag is not None and self._rec_depth is None and tag == self.record_tag \
                and self.stack[-1] == "body" and len(self.stack) == 2:
            self._rec_depth = len(self.stack)
            self._rec_start = len(self.out)
        self.out.append(start)
        self.stack.append(tag)

    def _close_top(self) -> None:
        tag = self.stack.pop()
        self.out.append(f"</{tag}>")
        if self._rec_depth is not None and len(self.stack) == self._rec_depth:
            self.records.append("".join(self.out[self._rec_start:]))
            self._rec_depth = None

    def _ensure_body(self, attrs=()) -> None:
        if self.seen_body:
            return
        while self.stack[-1] != "html":
            self._close_top()
        self._open("body", list(attrs))
        self.seen_body = True

    def _ensure_container(self, tag: str) -> None:
        """Put an element in head or body when it appears directly under html."""
        if self.stack[-1] != "html":
            return
        if not self.seen_body and tag in HEAD_ELEMENTS:
            self._open("head", [])
            return
        self._ensure_body()

    # -- parser callbacks -------------------------------------------------------------
    def handle_starttag(self, tag, attrs):
        if tag == "html":
            return
        if tag == "head":
            if not self.seen_body and "head" not in self.stack:
                while self.stack[-1] != "html":
                    self._close_top()
                self._open("head", [])
            return
        if tag == "body":
            self._ensure_body(attrs)
            return
        if not _XML_NAME.match(tag):
            return
        if "head" in self.stack and tag not in HEAD_ELEMENTS:
            while self.stack[-1] != "html":
                self._close_top()
        self._ensure_container(tag)
        closes = IMPLIED_END.get(tag, _CLOSES_P if tag in _BLOCK_CLOSES_P else _CLOSES_NOTHING)
        while len(self.stack) > 2 and self.stack[-1] in closes:
            self._close_top()
        if tag in _ITEM_LISTS:  # an open item ends at the next one, whatever is still open inside it
            top = len(self.stack)
            for place in range(len(self.stack) - 1, 1, -1):
                if self.stack[place] in _ITEM_LISTS[tag]:
                    break
                if self.stack[place] in closes:
                    top = place
            while len(self.stack) > top:
                self._close_top()
        if tag == "tr" and self.stack[-1] == "table":
            self._open("tbody", [])
        self._open(tag, attrs)
        if tag in VOID_ELEMENTS:
            self._close_top()

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)
        if tag not in VOID_ELEMENTS and _XML_NAME.match(tag) and tag not in ("html", "head", "body") \
                and self.stack[-1] == tag:
            self._close_top()

    def handle_endtag(self, tag):
        if tag in ("html", "body") or tag in VOID_ELEMENTS:
            return
        if tag not in self.stack[1:]:
            return
        while self.stack[-1] != tag:
            self._close_top()
        self._close_top()

    def handle_data(self, data):
        if not data:
            return
        if self.stack[-1] == "html":
            if not data.strip():
                return
            self._ensure_body()
        self.out.append(_esc_text(data))

    def handle_comment(self, data):
        return

    def handle_decl(self, decl):
        return

    def handle_pi(self, data):
        return

    def unknown_decl(self, data):
        return

    def finish(self, broken: bool = False) -> str:
        if not broken:
            self.close()
        if not broken and self.rawdata and not self.rawdata.lstrip().startswith("<"):
            self.handle_data(self.rawdata)
        while len(self.stack) > 1:
            self._close_top()
        return self.result()

    def result(self):
        self.out.append("</html>")
        return "".join(self.out)


def _as_xml_text(data: str) -> str:
    """A text as an XML parser would read it."""
    return _XML_ILLEGAL.sub("", data).replace("\r\n", "\n").replace("\r", "\n") if _XML_UNUSUAL.search(data) else data


def _as_xml_value(value: str | None) -> str:
    """An attribute's value as an XML parser would read it."""
    return _XML_ILLEGAL.sub("", value).replace("\r", " ") if value and _XML_UNUSUAL.search(value) else value or ""


class _TreeTidier(_Tidier):
    """Builds the elements that an XML parser would read from the tidier's markup, without writing it out."""

    def __init__(self, record_tag: str | None = None):
        super().__init__(record_tag)
        self.tree = ElementTree.TreeBuilder()
        self.tree.start("html", {})

    def _open(self, tag: str, attrs) -> None:
        kept = {}
        for name, value in attrs:
            if name and name not in kept and _XML_NAME.match(name) and not name.startswith("xml"):
                kept[name] = _as_xml_value(value)
        element = self.tree.start(tag, kept)
        if self.record_tag == tag and self._rec_depth is None and len(self.stack) == 2 and self.stack[-1] == "body":
            self._rec_depth = 2
            self._record = element
        self.stack.append(tag)

    def _close_top(self) -> None:
        self.tree.end(self.stack.pop())
        if self._rec_depth is not None and len(self.stack) == self._rec_depth:
            self.records.append(self._record)
            self._rec_depth = None

    def handle_data(self, data):
        if not data:
            return
        if self.stack[-1] == "html":
            if not data.strip():
                return
            self._ensure_body()
        self.tree.data(_as_xml_text(data))

    def result(self) -> ElementTree.Element:
        self.tree.end("html")
        return self.tree.close()


def _tidied(html: str, record_tag: str | None, kind: type[_Tidier]):
    html = _ODD_SECTION.sub("", html)
    t = kind(record_tag)
    last = html.rfind("<")
    cut = len(html) if last < 0 or ">" in html[last:] else last  # a page may end within a tag
    try:
        if t.feed_plain(html[:cut]):
            t.feed(html[cut:])
        else:
            t = kind(record_tag)
            t.feed(html)
        doc = t.finish()
    except (AssertionError, ValueError):  # a declaration the tokenizer can't read: keep what stands before it
        doc = t.finish(broken=True)
    return t.records if record_tag is not None else doc


def tidy_one(html: str | None, record_tag: str | None = None):
    """Well-formed XHTML for one page (or its top-level ``record_tag`` elements)."""
    return None if html is None else _tidied(html, record_tag, _Tidier)


def tree_of(html: str, record_tag: str | None = None):
    """The root element of :func:`tidy_one`'s document (or the top-level ``record_tag`` elements)."""
    return _tidied(html, record_tag, _TreeTidier)


_PAGES_AT_ONCE = 200


def _each_page(pages: pa.Array, read: Callable, kind: pa.DataType) -> pa.Array:
    """``read`` of every page.  Only some pages at a time are Python objects, which take several times their bytes."""
    parts = [pa.array([read(page) for page in pages.slice(at, _PAGES_AT_ONCE).to_pylist()], kind)
             for at in range(0, len(pages), _PAGES_AT_ONCE)]
    return pa.concat_arrays(parts) if parts else pa.array([], kind)


@F.arrow_udf(T.StringType())
def _tidy_udf(texts: pa.Array) -> pa.Array:
    return _each_page(texts, tidy_one, pa.string())


def tidy_html(c) -> Column:
    """Rewrite an HTML string column as well-formed XHTML (``/html/head``, ``/html/body``).

    Fragments are wrapped in ``html/body``; everything still open at the end of input is
    closed, so a page cut off mid-way still yields the fields before the cut.
    """
    return _tidy_udf(F.col(c) if isinstance(c, str) else c)


# What the paths of read_fields are made of: steps down to a child (/) or to anything below (//).
_CLASS_TEST = r"contains\(concat\(' ', normalize-space\(@class\), ' '\), ' ([^' ]+) '\)"
_TEST = re.compile(rf"""\[(?:([0-9]+)|@([\w-]+)=(?:"([^"]*)"|'([^']*)')|{_CLASS_TEST})\]""")
_STEP = re.compile(r"""(//?)([\w-]+|\*)((?:\[(?:[^\]"']|"[^"]*"|'[^']*')*\])*)""")
_PATH = re.compile(r"(.+?)(?:/(text\(\)|@[\w-]+))?")
_BLANKS = re.compile("[ \t\r\n]+")


def _tests_of(source: str) -> list[Callable[[list], list]]:
    """Each predicate of a step as a function from elements to those that pass."""
    def one(test: re.Match) -> Callable[[list], list]:
        place, name, double, single, token = test.groups()
        if place:
            return lambda found, at=int(place): found[at - 1:at]
        if name:
            return lambda found, value=double or single or "": [e for e in found if e.get(name) == value]
        return lambda found: [e for e in found if token in e.get("class", "") and token in _BLANKS.split(e.get("class"))]

    tests = list(_TEST.finditer(source))
    if "".join(t[0] for t in tests) != source:
        raise ValueError(f"read_fields can't test {source}")
    return [one(t) for t in tests]


def _parts_of(path: str) -> tuple[str, str | None]:
    """A path's steps, and the text() or attribute at its end."""
    if path.startswith("(") and path.endswith(")[1]"):
        path = path[1:-4]
    return _PATH.fullmatch(path).groups()


def field_reader(paths: Mapping[str, str]) -> Callable[[ElementTree.Element], list[str | None]]:
    """A function that gives the text of each path's first match in a document, None where nothing matches.

    Paths are XPaths of plain steps (``/a``, ``//a``, ``//*``) with places, attribute values and class
    tokens as tests, also as :func:`css_path` writes them.  They may end in ``text()`` or an attribute.
    Steps that several paths begin with are taken once for each document.
    """
    numbers: dict[tuple, int] = {}
    ends = []
    for path in paths.values():
        steps, what = _parts_of(path)
        found = list(_STEP.finditer(steps))
        if "".join(step[0] for step in found) != steps or any(step[1] == "//" and re.search(r"\[[0-9]", step[3]) for step in found):
            raise ValueError(f"read_fields can't follow {path}")
        at = 0
        for step in found:
            at = numbers.setdefault((at, *step.groups()), len(numbers) + 1)
        # Below nested elements, matches can be found out of order.
        ends.append((at, what, any(step[1] == "//" for step in found[:-1])))
    plan = [(before, axis == "//", tag, _tests_of(tests)) for before, axis, tag, tests in numbers]

    def read(root: ElementTree.Element) -> list[str | None]:
        top = ElementTree.Element("document")
        top.append(root)
        places = [[top]]
        for before, deep, tag, tests in plan:
            found = []
            for parent in places[before]:
                near = [e for e in (parent.iter(tag) if deep else parent) if e is not parent and tag in (e.tag, "*")]
                for test in tests:
                    near = test(near)
                found += near
            places.append(found)
        return [_text_of(top, places[at], what, nested) for at, what, nested in ends]

    return read


def _text_of(top: ElementTree.Element, found: list, what: str | None, nested: bool) -> str | None:
    """The first text that ``what`` (text(), an attribute or, if None, the whole element) gives, in document order."""
    if what == "text()":
        return _first_text(top if len(found) > 1 else found[0], {id(e) for e in found}) if found else None
    if nested and len(found) > 1:
        wanted = {id(e) for e in found}
        found = [e for e in top.iter() if id(e) in wanted]
    if what:
        return next((e.get(what[1:]) for e in found if what[1:] in e.keys()), None)
    return "".join(found[0].itertext()) if found else None


def _first_text(start: ElementTree.Element, wanted: set[int]) -> str | None:
    """The first text that stands directly in one of the ``wanted`` elements (by id) at or below ``start``."""
    ahead = [start]
    while ahead:
        e = ahead.pop()
        if isinstance(e, str):
            return e
        own = id(e) in wanted
        if own and e.text:
            return e.text
        for child in reversed(e):
            if own and child.tail:
                ahead.append(child.tail)
            ahead.append(child)
    return None


class _Blank(str):
    """Stands for a blank text: stripping leaves nothing of it."""

    def strip(self, *_) -> str:
        return ""


class _Outline(_TreeTidier):
    """Builds a page's elements with numbers in place of its texts."""

    def handle_data(self, data):
        super().handle_data("raw " if data and self.stack[-1] in self.CDATA_CONTENT_ELEMENTS else data)


class _Shapes(dict):
    """For a tag's source, what it is without the values of attributes that no path tests; None if not plainly written."""

    def __init__(self, tested: set[str]):
        super().__init__()
        self.tested = tested

    def __missing__(self, source: str) -> str | None:
        tag, shape = _plain_tag(source), None
        if tag:
            kind, name, attributes = tag
            shape = sys.intern(f"{kind}<{name}>{[(k, v if k in self.tested else None) for k, v in attributes]}")
        if len(self) >= _MOST_TAGS_KEPT:
            self.clear()
        self[source] = shape
        return shape


_MOST_LAYOUTS_KEPT = 2_000
_SEEN_ONCE, _UNKNOWN = "seen once", ""


def page_reader(paths: Mapping[str, str], record_tag: str | None = None) -> Callable[[str], list]:
    """A function that gives the texts of :func:`field_reader` for a page, or for each of its top-level ``record_tag`` elements.

    Pages of one site share layouts: the same tags in the same order.  When a layout comes back, the
    places of its fields are worked out on an outline and kept, and pages of that layout are then
    read without building their elements.  Lists are taken item by item, so that their length and
    the order of different items make no new layouts.  Any other page is read in full.
    """
    read = field_reader(paths)
    parts = [_parts_of(path) for path in paths.values()]
    tested = {"class"} | {test[2] for steps, _ in parts for test in _TEST.finditer(steps) if test[2]}
    wanted = [what[1:] if what and what.startswith("@") else None for _, what in parts]
    told_apart = tested.isdisjoint(wanted)
    shapes, opening, layouts = _Shapes(tested), f"<{record_tag}>", {}

    def in_full(html: str) -> list:
        return read(tree_of(html)) if record_tag is None else [read(record) for record in tree_of(html, record_tag)]

    def places_in(tags: list[tuple], states: tuple) -> tuple:
        """Whether the next item may follow, and for each record and field the numbers of its texts or of its tag."""
        texts = ["" if blank is None else (_Blank if blank else str)(f"{at} ") for at, blank in enumerate(states)]
        outline = _Outline(record_tag)
        pieces = [piece for text in texts for piece in (text, "raw ")][:-1]
        if not outline.feed_pieces(pieces, [
                (kind, name, [(k, v if k in tested else f"{at} ") for k, v in attributes]) for at, (kind, name, attributes) in enumerate(tags)]):
            return _UNKNOWN
        closed = outline.stack == ["html", "body"]
        root = outline.finish()
        found = [read(record) for record in ([root] if record_tag is None else outline.records)]
        if any(text and "raw" in text for row in found for text in row):
            return _UNKNOWN
        return closed, [[None if text is None else [int(n) for n in text.split()] for text in row] for row in found]

    def value_of(source: str, name: str) -> str:
        return _as_xml_value(next(value for key, value in _plain_tag(source)[2] if key == name))

    def page(html: str) -> list:
        plain = _ODD_SECTION.sub("", html) if "<![" in html else html
        pieces = _TAGS.split(plain)
        sources, texts = pieces[1::2], pieces[::2]
        shape = [shapes[source] for source in sources]
        if None in shape or plain.count("<") != len(shape) or not told_apart:
            return in_full(html)
        unusual = "&" in plain or _XML_UNUSUAL.search(plain)
        if unusual:
            texts = [unescape(text) for text in texts]
        states = [text.isspace() if text else None for text in texts]
        if unusual:
            texts = [_as_xml_text(text) for text in texts]
            if texts.count("") != pieces[::2].count(""):  # nothing is left of some text
                return in_full(html)
        starts = [at for at, tag in enumerate(shape) if tag.startswith(opening)] if record_tag else []
        rows, known = [], True
        for first, end in zip([0, *starts[1:]], [*starts[1:], len(shape)]):
            # The text before an item belongs to the item before it.
            state = (None if first else states[0], *states[first + 1:end + 1])
            key = (*shape[first:end], *state)
            layout = layouts.get(key)
            if layout is None:
                if len(layouts) >= _MOST_LAYOUTS_KEPT:
                    layouts.clear()
                layouts[key] = _SEEN_ONCE
            elif layout is _SEEN_ONCE:
                layout = layouts[key] = places_in([_plain_tag(source) for source in sources[first:end]], state)
            if not layout or layout is _SEEN_ONCE or not (layout[0] or end == len(shape)):
                known = False
            elif known:
                for places in layout[1]:
                    rows.append([
                        None if at is None else value_of(sources[first + at[0]], name) if name
                        else "".join([texts[first + n] for n in at]) for at, name in zip(places, wanted)])
        return in_full(html) if not known else rows if record_tag else rows[0]

    return page


def read_fields(df: DataFrame, html_col: str, paths: Mapping[str, str], into: str = "_fields") -> tuple[DataFrame, dict[str, Column]]:
    """Take the fields out of each HTML page, as :func:`field_reader` does, in place of the page.

    Returns the frame, with the texts in the helper column ``into``, and one column expression per field.
    """
    read = page_reader(paths)

    @F.arrow_udf(T.ArrayType(T.StringType()))
    def fields(pages: pa.Array) -> pa.Array:
        return _each_page(pages, lambda page: None if page is None else read(page), pa.list_(pa.string()))

    return df.withColumn(into, fields(html_col)).drop(html_col), {name: F.get(into, F.lit(i)) for i, name in enumerate(paths)}


def _xpath_literal_ok(path: str) -> str:
    if SEP in path:
        raise ValueError("XPath must not contain the field separator")
    return path


# The JDK's XPath compiler refuses expressions with more than 100 operators (secure
# processing).  Fields are grouped so each composed expression stays below that; the
# estimate counts every character that can start an operator, so it over-counts.
_OP_BUDGET = 95


def _op_estimate(path: str) -> int:
    return sum(path.count(ch) for ch in "/[@=(,|") + 4


def _chunks(paths: Mapping[str, str]) -> list[list[str]]:
    groups: list[list[str]] = []
    cur: list[str] = []
    used = 0
    for name, path in paths.items():
        cost = 2 * _op_estimate(path)
        if cur and used + cost > _OP_BUDGET:
            groups.append(cur)
            cur, used = [], 0
        cur.append(name)
        used += cost
    if cur:
        groups.append(cur)
    return groups


def with_fields(df: DataFrame, xml_col: str, paths: Mapping[str, str], drop_xml: bool = True,
                prefix: str = "_fx") -> tuple[DataFrame, dict[str, Column]]:
    """Evaluate the composed XPaths once per page into helper columns; drop the markup.

    Returns the frame and one column expression per field that reads the helper columns.
    Keeping the XPath results in their own columns means each is computed once per row,
    however often later expressions (filters, preferences, casts) refer to a field.
    """
    xml_c = F.col(xml_col)
    helpers: dict[str, Column] = {}
    out: dict[str, Column] = {}
    for gi, group in enumerate(_chunks(paths)):
        pieces = []
        for name in group:
            p = _xpath_literal_ok(paths[name])
            pieces += [f"boolean({p})", f"'{SEP}'", f"string({p})", f"'{SEP}'"]
        expr = "concat(" + ", ".join(pieces[:-1]) + ")"
        helper = f"{prefix}{gi}"
        helpers[helper] = F.split(F.xpath_string(xml_c, F.lit(expr)), SEP, -1)
        for i, name in enumerate(group):
            arr = F.col(helper)
            out[name] = F.when(F.get(arr, 2 * i) == F.lit("true"), F.get(arr, 2 * i + 1))
    res = df.withColumns(helpers)
    if drop_xml:
        res = res.drop(xml_col)
    return res, out


def extract_fields(df: DataFrame, xml_col: str, paths: Mapping[str, str], trim: bool = True) -> DataFrame:
    """Add one column per XPath: the (trimmed) text of its first match, null when absent."""
    out, vals = with_fields(df, xml_col, paths, drop_xml=False, prefix="_fx")
    helpers = [c for c in out.columns if c.startswith("_fx") and c not in df.columns]
    return out.withColumns({k: (trim_ws(v) if trim else v) for k, v in vals.items()}).drop(*helpers)


def extract_all_text(xml, tag: str, css_class: str) -> Column:
    """Array of the whole text of every ``tag`` with a class, nested markup included, in document order.

    In a page's order, an element's class comes right before its texts, and so tells where
    the next one begins.  The elements must not stand in one another, nor show their class
    name as text.
    """
    path = f"//{tag}[{has_class(css_class)}]"
    nodes = F.xpath(F.col(xml) if isinstance(xml, str) else xml, F.lit(f"{path}/@class | {path}//text()"))
    begins = lambda x: F.concat(F.lit(" "), x, F.lit(" ")).contains(f" {css_class} ")
    texts = F.split(F.array_join(F.transform(nodes, lambda x: F.when(begins(x), SEP).otherwise(x)), ""), SEP, -1)
    return F.slice(texts, 2, 1 << 30)  # what stands before the first element is dropped


def has_class(token: str) -> str:
    """XPath predicate body for an element carrying one class token."""
    return f"contains(concat(' ', normalize-space(@class), ' '), ' {token} ')"


def css_path(selector: str) -> str:
    """XPath for a descendant chain of ``tag.class1.class2`` steps (``ul.a a.b``)."""
    steps = []
    for step in selector.split():
        tag, *classes = step.split(".")
        preds = "".join(f"[{has_class(c)}]" for c in classes)
        steps.append(f"//{tag or '*'}{preds}")
    return "(" + "".join(steps) + ")[1]"


def extract_records(df: DataFrame, html_col: str, tag: str, paths: Mapping[str, str],
                    pos_col: str = "pos", trim: bool = True) -> DataFrame:
    """One row per top-level ``tag`` element of an HTML fragment, with fields relative to it.

    ``paths`` are paths of :func:`field_reader` rooted at the record (``/li/a/@href``).  A record without some
    child yields null for that field only.
    """
    read = page_reader(paths, tag)

    @F.arrow_udf(T.ArrayType(T.ArrayType(T.StringType())))
    def records(pages: pa.Array) -> pa.Array:
        return _each_page(pages, lambda page: None if page is None else read(page), pa.list_(pa.list_(pa.string())))

    found = df.select("*", F.posexplode(records(html_col)).alias("_pos0", "_fields")).drop(html_col)
    texts = {name: F.get("_fields", F.lit(i)) for i, name in enumerate(paths)}
    return (
        found.withColumns({k: (trim_ws(v) if trim else v) for k, v in texts.items()})
        .withColumn(pos_col, (F.col("_pos0") + 1).cast("int"))
        .drop("_pos0", "_fields")
    )
