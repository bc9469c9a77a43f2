"""Extract assignments from source code and configuration and resolve their constant values."""

import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import islice

_NAME = r"[A-Za-z_][\w.-]{0,127}+"

# Supported forms of assignment target. Each match ends where the value may begin.
_TARGET = re.compile(
    rf"""\b(?:name|key)["']?[ \t]*+[:=][ \t]*+["']?(?P<pair>{_NAME})["']?
            [\s,]++["']?value["']?[ \t]*+[:=]
      | <(?P<element>{_NAME})>
      | \([ \t]*+["'](?P<argument>{_NAME})["'][ \t]*+,
      | \bset_?(?P<setter>{_NAME})\(
      | (?:\#define|\bENV)[ \t]++(?P<macro>{_NAME})(?=[ \t])
      | (?<!\S)--(?P<option>{_NAME})(?=[ \t]++[^\s=-])
      | \b(?:var|const)[ \t]++(?P<declared>{_NAME})[ \t]++[\w\[\]]++[ \t]*+=
      | ://[^\s:/@]*+:(?P<password>)(?=[^\s:/@]++@)
      | ^[ \t]*+(?:(?:const|let|local|var)[ ])?[(\[]?
            (?P<unpacked>{_NAME}(?:,[ \t]*+{_NAME})++)[)\]]?[ \t]++:?=(?![=>])
      | (?<![\w.])(?P<variable>{_NAME})["']?\]?(?:\[\d*+\])?
            (?:[ \t]*+:[ \t]*+&?[A-Za-z\[\]?]++(?:[ ]\|[ ]\w++)*+(?=[ \t]++=))?
            [ \t]*+(?::=|=>|<-(?=[ \t])|\+?=(?!=)|:(?![:/]))""",
    re.ASCII | re.MULTILINE | re.VERBOSE,
)
_TARGET_MARKS = ("=", ":", "<", "(", "#", "--", "ENV")
_CHAINED_TARGET = re.compile(rf"(?<=[ \t]=)[ \t]++{_NAME}[ \t]++=[ \t]", re.ASCII)

# Prefixes to skip before a value: a line break, an HTTP authorisation scheme, a lookup that uses
# the value as its default, or a conversion call.
_LEAD = re.compile(
    rf"""(?:(?<==)|(?<=["']:))\s++(?=["'])
      | (?<=>)\s++
      | [ \t]*+(?: (?:Basic|Bearer)[ ]
                 | {_NAME}[(\[]["']{_NAME}["'][)\]][ \t]*+(?:or\b|\|\||\?[?:])
                 | (?:\w++\.){{0,4}}(?:env|fetch|get|getenv|getProperty)\(["']{_NAME}["'][ \t]*+,
                 | (?:new[ ])?(?:\w++\.)?(?:String|SecretStr|b64decode|bytes|from|str)(?=\() )""",
    re.ASCII | re.VERBOSE,
)

_TERM = re.compile(
    r"""[ \t]*+(?:\(\s*+)?
    (?: [bfruBFRU@]{0,2}(?: \"\"\"(?P<long>.*?)\"\"\" | '''(?P<long_single>.*?)'''
                          | "(?P<double>(?:[^"\\\n]|\\.)*+)" | '(?P<single>(?:[^'\\\n]|\\.)*+)'
                          | `(?P<backtick>[^`]*+)` )
      | (?P<bare>(?:\$\{[\w.-]++\}|[^\s"'`,;:=&<>(){}\[\]])++(?:=++(?!\S))?) )""",
    re.ASCII | re.DOTALL | re.VERBOSE,
)
_YAML_BLOCK = re.compile(
    r" ++[|>][+-]?\r?\n( ++)(?P<lines>[^\r\n]*+(?:\r?\n\1[^\r\n]*+)*+)"
)
_JOINER = re.compile(
    r"""\s*+(?:\+|\|\||\?[?:])\s*+|[ \t]++\.\.?[ \t]++|[ \t]*+(?:\\\n\s*+|or[ \t]++)?(?=["'])"""
)
_INTERPOLATION = re.compile(
    rf"[$#]?\{{({_NAME})\}}|\$([A-Za-z_]\w*+)|%\(({_NAME})\)s", re.ASCII
)
_CODE_REFERENCE = re.compile(r"[A-Za-z_]++\.?|\w++(?:\.[A-Za-z_]\w{0,15}+)++", re.ASCII)

# List syntax: brackets, parentheses or YAML block sequences.
_NEXT_DASH = r"[ \t]*+\r?\n[ \t]*+-[ ]"
_LIST_START = re.compile(
    rf"""\s*+\[\s*+(?=["'])|[ \t]*+(?=\(\s*+["'][^"'\n]*+["'],)|{_NEXT_DASH}"""
)
_ELEMENT_END = re.compile(r"[ \t]*+(?:[,;\])#\r\n]|//|\Z)")
_NEXT_ELEMENT = re.compile(rf"[ \t]*+,\s*+|{_NEXT_DASH}")
_INDEX = re.compile(r"(?:\[[0-9]++\])?")

# Longer values do not improve secret detection, and the cap bounds the growth of `a = a + a`.
_MAX_VALUE_CHARS = 256


@dataclass(eq=False)
class Constant:
    """The constant-folded `value` of `name`, with its literal `spans` and source constants."""

    name: str
    value: str = ""
    spans: list[tuple[int, int]] = field(default_factory=list)
    sources: list["Constant"] = field(default_factory=list)

    def add_literal(self, text: str, start: int, end: int) -> None:
        if start < end:
            self.spans.append((start, end))
            self.value += text[
                start : min(end, start + _MAX_VALUE_CHARS - len(self.value))
            ]

    def add_source(self, source: "Constant | None") -> None:
        if source is not None:
            self.sources.append(source)
            self.value = (self.value + source.value)[:_MAX_VALUE_CHARS]


def extract_constants(text: str) -> Iterator[Constant]:
    """Yield every assignment in the text, resolving references to earlier constants.

    Supports `=`, `:=`, `=>`, `<-`, `+=` and `:` after a plain, quoted, subscripted or typed
    name, XML elements, name-value pairs, `("name", value)` and setter calls, macros, `ENV` lines,
    CLI options, and passwords in URLs. Values may be concatenated, interpolated, YAML blocks,
    or defaults for a lookup. Chained assignments (`a = b = "x"`) and tuple unpacking
    (`a, b = "x", "y"`) bind every name, and list elements are named `a[0]`, `a[1]` and so on.
    Assignments inside string literals are also extracted.
    """
    if any(marker in text for marker in _TARGET_MARKS):
        yield from _scan_assignments(text, 0, len(text), {})


def _scan_assignments(
    text: str, position: int, end: int, symbols: dict[str, Constant]
) -> Iterator[Constant]:
    block_end, chained = 0, []
    while target := _TARGET.search(text, position, end):
        position = target.end()
        if target.lastgroup == "password":
            constant = Constant("password")
            _interpolate(constant, text, position, text.index("@", position), symbols)
            yield constant
        # Scanning continues inside a YAML block, but nested blocks are treated as plain text.
        elif position >= block_end and (
            block := _YAML_BLOCK.match(text, position, end)
        ):
            block_end = block.end()
            constant = Constant(target[target.lastgroup])
            _interpolate(constant, text, *block.span("lines"), symbols)
            yield constant
        elif _CHAINED_TARGET.match(text, position, end):
            chained.append(Constant(target[target.lastgroup]))
        else:
            for name, terms in _parse_bindings(text, target, end):
                constant = Constant(name)
                if target[0].endswith("+="):
                    constant.add_source(symbols.get(name))
                yield from _fold_terms(constant, text, terms, symbols)
                if terms:
                    # A bare word may itself be the next target, as in `options: token=x`.
                    position = (
                        terms[-1].start("bare")
                        if terms[-1]["bare"]
                        else terms[-1].end()
                    )
            while chained:
                chained[-1].add_source(constant)
                yield from _fold_terms(chained.pop(), text, [], symbols)


def _parse_bindings(
    text: str, target: re.Match, end: int
) -> list[tuple[str, list[re.Match]]]:
    """Return a `(name, value terms)` pair for each name that the target binds.

    Multiple names with a different number of values are a declaration, as in `var a, b = "x"`.
    """
    names = [name.strip() for name in target[target.lastgroup].split(",")]
    list_start = _LIST_START.match(text, target.end(), end)
    elements = _parse_elements(text, (list_start or target).end(), end)
    if len(names) > 1:
        values = list(islice(elements, len(names) + 1))
        if len(values) == len(names):
            return list(zip(names, values))
    elif list_start and (values := list(elements)):
        return [
            (names[0], []),
            *((f"{names[0]}[{i}]", terms) for i, terms in enumerate(values)),
        ]
    return [(names[-1], _parse_terms(text, target.end(), end))]


def _parse_elements(text: str, position: int, end: int) -> Iterator[list[re.Match]]:
    """Yield the terms of each element in a sequence, stopping if an element is actually a key."""
    while (terms := _parse_terms(text, position, end)) and _ELEMENT_END.match(
        text, terms[-1].end(), end
    ):
        yield terms
        if not (separator := _NEXT_ELEMENT.match(text, terms[-1].end(), end)):
            return
        position = separator.end()


def _parse_terms(text: str, position: int, end: int) -> list[re.Match]:
    """Return the string literals and bare words that make up one value."""
    prefix = _LEAD.match(text, position, end)
    terms = []
    term = _TERM.match(text, prefix.end() if prefix else position, end)
    while term:
        terms.append(term)
        operator = _JOINER.match(text, term.end(), end)
        term = operator and _TERM.match(text, operator.end(), end)
    return terms


def _fold_terms(
    constant: Constant, text: str, terms: list[re.Match], symbols: dict[str, Constant]
) -> Iterator[Constant]:
    """Fold the terms into `constant`, yielding it after any assignments nested in its strings."""
    for term in terms:
        span = term.span(term.lastgroup)
        if term["bare"]:
            _add_bare_word(constant, text, *span, symbols)
        else:
            _interpolate(constant, text, *span, symbols)
            yield from _scan_assignments(text, *span, symbols)
    symbols[constant.name] = constant
    yield constant


def _add_bare_word(
    constant: Constant, text: str, start: int, end: int, symbols: dict[str, Constant]
) -> None:
    """Append an unquoted word if it is a known constant or a config value; ignore other code."""
    word = text[start : _INDEX.match(text, end).end()]
    if word in symbols:
        constant.add_source(symbols[word])
    elif not (text.startswith(("(", "["), end) or _CODE_REFERENCE.fullmatch(word)):
        _interpolate(constant, text, start, end, symbols)


def _interpolate(
    constant: Constant, text: str, start: int, end: int, symbols: dict[str, Constant]
) -> None:
    for reference in _INTERPOLATION.finditer(text, start, end):
        constant.add_literal(text, start, reference.start())
        constant.add_source(symbols.get(reference[reference.lastindex]))
        start = reference.end()
    constant.add_literal(text, start, end)
