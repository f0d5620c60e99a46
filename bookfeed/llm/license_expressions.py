"""Licence expressions such as ``MIT OR (GPL-2.0-only WITH Classpath-exception-2.0)``, by Dijkstra's shunting yard."""

import re
from collections.abc import Iterable
from typing import NamedTuple

# Restriction score of each license family, from 0 (unrestricted) to 1 (no reuse allowed).
RESTRICTION_SCORES = {
    "public-domain": 0.0,
    "mit": 0.1,
    "isc": 0.1,
    "bsd": 0.1,
    "apache": 0.2,
    "cc-by": 0.2,
    "mpl": 0.4,
    "epl": 0.4,
    "lgpl": 0.5,
    "cc-by-sa": 0.6,
    "gpl": 0.7,
    "agpl": 0.8,
    "cc-by-nd": 0.9,
    "cc-by-nc": 0.9,
    "other": 0.9,
    "proprietary": 1.0,
}
# An exception waives copyleft for code that only links to the work, so the license is scored as weak copyleft.
COPYLEFT = ("lgpl", "gpl", "agpl")
WEAK_COPYLEFT_SCORE = 0.4

# Identifiers that do not start with their family name.
ALIASES = {
    "cc0": "public-domain",
    "unlicense": "public-domain",
    "0bsd": "bsd",
    "unlicensed": "proprietary",
}

PRECEDENCE = {"or": 1, "and": 2, "with": 3}

_FAMILY_REGEX = re.compile(
    "(?:{})(?=v?[0-9]|[^a-z]|$)".format(
        "|".join(sorted([*RESTRICTION_SCORES, *ALIASES], reverse=True))
    )
)


def family(identifier: str) -> str:
    """Return the family of a license identifier, or ``other`` if it is not recognized."""
    match = _FAMILY_REGEX.match(identifier.lower())
    return ALIASES.get(match[0], match[0]) if match else "other"


def to_postfix(tokens: Iterable[str]) -> list[str]:
    """Convert the longest valid expression prefix to postfix with the shunting-yard algorithm, lowercasing operators.

    Real-world tags are often truncated or followed by prose, so parsing is lenient: a trailing operator is dropped and
    unclosed parentheses are closed.
    """
    output: list[str] = []
    stack: list[str] = []
    expects_operand, depth = True, 0
    for token in tokens:
        operator = token.lower()
        if expects_operand and token == "(":
            stack.append(token)
            depth += 1
        elif expects_operand and token[0].isalnum() and operator not in PRECEDENCE:
            output.append(token)
            expects_operand = False
        elif not expects_operand and operator in PRECEDENCE:
            while stack and PRECEDENCE.get(stack[-1], 0) >= PRECEDENCE[operator]:
                output.append(stack.pop())
            stack.append(operator)
            expects_operand = True
        elif not expects_operand and token == ")" and depth:
            output.extend(iter(stack.pop, "("))
            depth -= 1
        else:
            break
    while expects_operand and stack:
        expects_operand = stack.pop() == "("
    return output + [operator for operator in reversed(stack) if operator != "("]


class LicenseTerms(NamedTuple):
    """An evaluated expression: the license families it names and the restriction score of its most permissive option."""

    families: frozenset[str]
    restriction: float


def evaluate_postfix(postfix: Iterable[str]) -> LicenseTerms | None:
    """Evaluate a postfix license expression, returning None if it is empty.

    ``or`` takes the less restrictive operand, ``and`` takes the more restrictive one, and ``with`` applies an exception.
    """
    stack: list[LicenseTerms] = []
    for token in postfix:
        if token not in PRECEDENCE:
            stack.append(
                LicenseTerms(
                    frozenset([family(token)]), RESTRICTION_SCORES[family(token)]
                )
            )
            continue
        right, left = stack.pop(), stack.pop()
        if token == "with":
            is_copyleft = left.restriction in (
                RESTRICTION_SCORES[name] for name in left.families if name in COPYLEFT
            )
            stack.append(
                LicenseTerms(left.families, WEAK_COPYLEFT_SCORE)
                if is_copyleft
                else left
            )
        else:
            combine = min if token == "or" else max
            stack.append(
                LicenseTerms(
                    left.families | right.families,
                    combine(left.restriction, right.restriction),
                )
            )
    return stack.pop() if stack else None
