"""Lex source code and configuration into pairs of a name and the constant assigned to it.

One lexer covers the syntax that most languages and formats share: ``name = "text"``, ``name: text``,
``"name" => 'text'``, ``name: type = "text"``, ``table["name"] = "text"``, ``--name=text``,
``call("name", "text")``, ``<name>text</name>``, ``#define name "text"``, ``ENV name text``, and a ``name`` or
``key`` entry followed by its ``value``. A value may span multiple lines: in triple quotes, backticks or
parentheses, around a ``+``, after a backslash, or as a YAML block. Constants propagate through variables, ``+``
and ``.`` concatenation, and ``$name``, ``${name}`` or ``{name}`` string interpolation.
"""

import re
from collections.abc import Iterator
from dataclasses import dataclass

_NAME = r"[A-Za-z_][\w.-]*+"
_QUOTE = r"""(?P<quote>(?P<long>"{3}|'{3}|`)|["'])"""
_STRING = (
    rf"{_QUOTE}(?P<body>(?:\\[\s\S]|(?!(?P=quote))(?(long)[^\\]|[^\\\n]))*+)(?P=quote)"
)
_UNQUOTED_VALUE = r"""(?P<bare>(?:\$\{\w+\}|[^\s"'`,;&<>(){}\[\]])++)"""

_ASSIGNMENT_TARGET = re.compile(
    rf"""(?<![\w.-])(?P<directive>(?:\#define|ENV)[ \t]++)?-*+(?P<name>{_NAME})(?:
        ["']?\]?[ \t]*+(?::[ \t]*+[\w&\[\]]++[ \t]++(?==))?(?::=|=>|<-|=(?!=)|:(?![:/]))[ \t]*+
        | (?P<argument>["'],[ \t]*+(?=["']))
        | (?P<element>>(?=[^<>\s]++</(?P=name)>))
        | (?(directive)[ \t]++|(?!))
    )""",
    re.ASCII | re.VERBOSE,
)
_TERM = re.compile(rf"[bfru]{{0,2}}{_STRING}|{_UNQUOTED_VALUE}(?P<call>[(\[])?")
_VALUE_START = re.compile(r"""[\w"'`$]""")
_STRING_START = re.compile(r"""\(|[bfru]{0,2}["'`]""")
_CONCAT_OPERATOR = re.compile(
    r"\s*+\+\s*+(?=[\"'])|[ \t]*+(?:\+|\.|\|\|)[ \t]*+|(?:[ \t]|\\\r?\n)++(?=[\"'])"
)
_OPENING_PAREN = re.compile(r"\(\s*+(?=[bfru]{0,2}[\"'])")
_PARENTHESIZED_CONCAT = re.compile(r"\s*+\+\s*+|\s++(?=[bfru]{0,2}[\"'])")
_YAML_BLOCK_SCALAR = re.compile(
    r"[|>][+-]?[ \t]*+\r?\n(?P<indent> ++)(?P<body>[^\r\n]++(?:[\r\n]++(?P=indent)[^\r\n]*+)*+)"
)
_VARIABLE_REFERENCE = re.compile(r"\$?\{(\w+)\}|\$(\w+)")


@dataclass(frozen=True, eq=False)
class Constant:
    """An assigned value: the spans of the literals in its assignment, and the earlier constants it references."""

    literals: tuple[tuple[int, int], ...]
    sources: tuple["Constant", ...]
    is_quoted: bool


def _parse_value(
    text: str, pos: int, symbols: dict[str, Constant]
) -> tuple[Constant, int]:
    """Parse the terms after an assignment operator, returning the constant and its end position."""
    literals = []
    sources = []
    is_quoted = False
    end = pos
    concat_pattern = _CONCAT_OPERATOR
    if open_paren := _OPENING_PAREN.match(text, pos):
        pos = open_paren.end()
        concat_pattern = _PARENTHESIZED_CONCAT
    while term := _TERM.match(text, pos):
        group = "bare" if term["bare"] else "body"
        references = [
            braced or plain
            for braced, plain in _VARIABLE_REFERENCE.findall(term[group])
        ]
        if term["call"]:
            end = term.end()
            break
        if group == "bare" and term[group] in symbols:
            sources.append(symbols[term[group]])
        elif group == "bare" and not references and (literals or sources):
            break
        else:
            sources += [symbols[name] for name in references if name in symbols]
            literals += (
                [term.span(group)] if _VARIABLE_REFERENCE.sub("", term[group]) else []
            )
        is_quoted = is_quoted or group == "body"
        end = term.end()
        if not (concat_match := concat_pattern.match(text, end)):
            break
        pos = concat_match.end()
    return Constant(tuple(literals), tuple(sources), is_quoted), end


def _iter_raw_assignments(text: str) -> Iterator[tuple[str, Constant]]:
    symbols: dict[str, Constant] = {}
    pos = block_end = 0
    while target := _ASSIGNMENT_TARGET.search(text, pos):
        pos = target.end()
        is_first_argument = text[max(target.start() - 2, 0)] == "("
        chained_target = _ASSIGNMENT_TARGET.match(text, pos)
        if (target["argument"] and not is_first_argument) or (
            chained_target and _VALUE_START.match(text, chained_target.end())
        ):
            continue
        # A block or string may contain nested assignments (e.g. a connection string), so it is rescanned.
        if pos >= block_end and (block := _YAML_BLOCK_SCALAR.match(text, pos)):
            value = Constant((block.span("body"),), (), is_quoted=True)
            block_end = block.end()
        else:
            value, end = _parse_value(text, pos, symbols)
            pos = pos if _STRING_START.match(text, pos) else end
        symbols[target["name"]] = value
        if value.literals or value.sources:
            yield target["name"], value


def iter_assignments(text: str) -> Iterator[tuple[str, Constant]]:
    """Yield each constant assignment in order. Reassigning a name overrides its earlier value.

    A ``value`` entry directly after a ``name`` or ``key`` entry is assigned to the name that entry holds.
    """
    pending_key = None
    for name, value in _iter_raw_assignments(text):
        if pending_key and name.lower() == "value":
            name = text[slice(*pending_key[1].literals[0])]
        elif pending_key:
            yield pending_key
        pending_key = (
            (name, value)
            if name.lower() in ("name", "key") and len(value.literals) == 1
            else None
        )
        if not pending_key:
            yield name, value
    if pending_key:
        yield pending_key
