"""Licence expressions such as ``(MIT OR GPL-2.0-only WITH Classpath-exception-2.0) AND ISC``.

A shunting-yard parser evaluates an expression while reading it. An operand is
the set of licence labels it names and how much its terms ask for.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

#: How much a licence asks for, from least to most.
TERMS = ("permissive", "weak copyleft", "copyleft", "restricted")

#: Terms of licence families by label. Identifiers of other families count as restricted.
FAMILIES = {
    "0bsd": "permissive",
    "agpl": "copyleft",
    "apache": "permissive",
    "bsd": "permissive",
    "bsl": "permissive",
    "cc-by": "permissive",
    "cc-by-nc": "restricted",
    "cc-by-nc-nd": "restricted",
    "cc-by-nc-sa": "restricted",
    "cc-by-nd": "restricted",
    "cc-by-sa": "copyleft",
    "cc0": "permissive",
    "epl": "weak copyleft",
    "gfdl": "copyleft",
    "gpl": "copyleft",
    "isc": "permissive",
    "lgpl": "weak copyleft",
    "mit": "permissive",
    "mpl": "weak copyleft",
    "odbl": "copyleft",
    "public-domain": "permissive",
    "unlicense": "permissive",
    "zlib": "permissive",
}

_BINDS = {"or": 1, "and": 2, "with": 3}
_TOKEN = re.compile(r"[ \t]*([()]|[a-z0-9][a-z0-9.+:-]*)")
_VERSION = re.compile(r"-\d.*$")
_OWN_TERMS = "licenseref-"


@dataclass(frozen=True)
class Terms:
    """What an expression names and asks for; ``level`` is an index into ``TERMS``."""

    labels: frozenset[str]
    level: int


def _label(identifier: str) -> str:
    return _VERSION.sub("", identifier).rstrip(".+:-")


def _is_license(token: str) -> bool:
    """A known family, any identifier with a version, or a reference to own terms; not just any word."""
    return _label(token) in FAMILIES or token.startswith(_OWN_TERMS) or bool(_VERSION.search(token))


def _operand(identifier: str) -> Terms:
    label = _label(identifier)
    return Terms(frozenset([label]), TERMS.index(FAMILIES.get(label, "restricted")))


def _apply(operator: str, left: Terms, right: Terms) -> Terms:
    if operator == "with":  # an exception frees its licence from part of the duty to share alike
        return Terms(left.labels, 1 if left.level == 2 else left.level)
    level = min(left.level, right.level) if operator == "or" else max(left.level, right.level)
    return Terms(left.labels | right.labels, level)


def evaluate(text: str, start: int = 0) -> tuple[Terms | None, int]:
    """The expression at ``start`` of ``text`` (in lower case) and the place where it ends.

    ``or`` leaves the choice of the freer side, ``and`` asks for both, ``with``
    adds an exception; ``with`` binds strongest and ``or`` weakest. Reading ends
    where the grammar allows no further token, so text may follow. Operators
    without a right side are left out, open brackets end with the expression.
    Without any licence the result is None.
    """
    values: list[Terms] = []
    waiting: list[str] = []
    end = at = start
    depth = 0
    wants_operand = True

    def settle(strength: int) -> None:
        while waiting and waiting[-1] != "(" and _BINDS[waiting[-1]] >= strength:
            right, left = values.pop(), values.pop()
            values.append(_apply(waiting.pop(), left, right))

    while found := _TOKEN.match(text, at):
        token, at = found[1], found.end()
        if wants_operand and token == "(":
            waiting.append(token)
            depth += 1
        elif wants_operand and (waiting[-1:] == ["with"] or _is_license(token)):
            values.append(_operand(token))
            wants_operand, end = False, at
        elif not wants_operand and token in _BINDS:
            settle(_BINDS[token])
            waiting.append(token)
            wants_operand = True
        elif not wants_operand and token == ")" and depth:
            settle(0)
            waiting.pop()
            depth -= 1
            end = at
        else:
            break
    while len(waiting) - waiting.count("(") > max(len(values) - 1, 0):  # an operator without a right side
        waiting.pop()
    waiting = [w for w in waiting if w != "("]
    settle(0)
    return (values[0] if values else None), end
