"""Reference parser and brute-force evaluator for path queries."""

from __future__ import annotations

import re
from collections import defaultdict

from claimgraph.model import EDGE_KEY, EDGE_PROPERTIES, NODE_PROPERTIES

_NAME = r"[A-Za-z_]\w*"
_VALUE = r"(?s)'.*'|\$[A-Za-z_]\w*"


class ReferencePathQuery:
    """A parsed path query. Raises ``ValueError`` if the text is not a valid path query."""

    def __init__(self, text: str):
        self._ahead = list(re.finditer(r"'[^'\\]*'|\$?\w+|\S", text, re.ASCII))[::-1]
        self.spelling = []
        self._variables = []
        self._ways = []
        self._tests = []
        self._items = []
        self.column_names = []
        self._end = 0
        self._take("MATCH", keyword=True)
        self._element("()")
        while self._ahead and self._ahead[-1][0] in "<-":
            backward = self._take("<", optional=True)
            self._take("-")
            self._element("[]")
            for symbol in "-" if backward else "->":
                self._take(symbol)
            self._ways.append(EDGE_KEY[1::-1] if backward else EDGE_KEY[:2])
            self._element("()")
        filter_keyword = "WHERE"
        while self._take(filter_keyword, optional=True, keyword=True):
            self._test()
            filter_keyword = "AND"
        while self._take(
            "," if self._items else "RETURN", bool(self._items), keyword=True
        ):
            self._item(text)
        self._limit = self._take("LIMIT", True, True) and self._take(
            rf"\d{{1,9}}|\${_NAME}"
        )
        if [token[0] for token in self._ahead] not in ([], [";"]):
            raise ValueError(text)
        if len(self._items) > 1 and not all(key for _, key in self._items):
            raise ValueError(text)

    def _take(
        self, pattern: str, optional: bool = False, keyword: bool = False
    ) -> str | None:
        token = self._ahead[-1][0] if self._ahead else ""
        token = token.upper() if keyword and token.isascii() else token
        if re.fullmatch(pattern, token, re.ASCII):
            self._end = self._ahead.pop().end()
            self.spelling.append(token)
            return token
        if optional:
            return None
        raise ValueError(token)

    def _key(self, position: int, *extra_keys: str) -> str:
        return self._take(
            "|".join(
                (*EDGE_PROPERTIES, *extra_keys) if position % 2 else NODE_PROPERTIES
            )
        )

    def _element(self, brackets: str) -> None:
        position = len(self._variables)
        self._take(re.escape(brackets[0]))
        variable = self._take(_NAME, optional=True)
        if variable and variable in self._variables:
            raise ValueError(variable)
        self._variables.append(variable)
        if position % 2 and self._take(":", optional=True):
            self._take("RELATES_TO")
        if self._take("{", optional=True):
            key, _, value, _ = self._key(position), *map(self._take, (":", _VALUE, "}"))
            self._tests.append((position, key, str, "=", value))
        self._take(re.escape(brackets[1]))

    def _test(self) -> None:
        lowercase = self._take("TOLOWER", True, True) and self._take(r"\(")
        position = self._variables.index(self._take(_NAME))
        _ = self._take(r"\.")
        key = self._key(position)
        _ = lowercase and self._take(r"\)")
        operator = self._take("=|CONTAINS", keyword=True)
        value = self._take(_VALUE)
        self._tests.append(
            (position, key, str.lower if lowercase else str, operator, value)
        )

    def _item(self, text: str) -> None:
        start = self._end
        is_count = self._take("COUNT", True, True) and self._take(r"\(")
        position = self._variables.index(self._take(_NAME))
        self._take(r"\)" if is_count else r"\.")
        self._items.append(
            (position, None if is_count else self._key(position, "pubmed_ids"))
        )
        expression = text[start : self._end].strip()
        self.column_names.append(
            self._take(_NAME) if self._take("AS", True, True) else expression
        )

    def values(self, params: dict) -> tuple:
        """Return the bound parameter values. Raises ``KeyError`` if one is missing or invalid."""
        if self._limit and not re.fullmatch(
            "[0-9]{1,9}", _resolve_parameter(self._limit, params) or ""
        ):
            raise KeyError(self._limit)
        return tuple(params[token[1:]] for token in self.spelling if token[0] == "$")

    def rows(
        self, params: dict, nodes: list[dict], edges: list[dict]
    ) -> list[list[str]]:
        candidates = [
            edges if position % 2 else nodes for position in range(len(self._variables))
        ]
        for position, key, normalize, operator, token in self._tests:
            value, compare = _resolve_parameter(token, params), (
                str.__eq__ if operator == "=" else str.__contains__
            )
            matches = (
                element
                for element in candidates[position]
                if compare(normalize(element[key]), value)
            )
            candidates[position] = [] if value is None else list(matches)
        adjacency_by_hop, frontier = [], {
            node["ontology_id"]: node for node in candidates[-1]
        }
        for hop, (src_key, dst_key) in reversed(list(enumerate(self._ways))):
            adjacency_by_hop.insert(0, defaultdict(list))
            for edge in (
                edge for edge in candidates[2 * hop + 1] if edge[dst_key] in frontier
            ):
                adjacency_by_hop[0][edge[src_key]].append(
                    (edge, frontier[edge[dst_key]])
                )
            frontier = {
                n["ontology_id"]: n
                for n in candidates[2 * hop]
                if n["ontology_id"] in adjacency_by_hop[0]
            }
        walks = [(node,) for node in frontier.values()]
        for adjacency in adjacency_by_hop:
            extensions = (
                (walk, step)
                for walk in walks
                for step in adjacency[walk[-1]["ontology_id"]]
            )
            walks = [
                walk + step for walk, step in extensions if step[0] not in walk[1::2]
            ]

        limit = self._limit and int(_resolve_parameter(self._limit, params))
        if not self._items[0][1]:
            return [[str(len(walks))]][:limit]
        top_walks = sorted(walks, key=walk_order)[:limit]
        projected_rows = (
            [walk[position][key] for position, key in self._items] for walk in top_walks
        )
        return [list(map(_format_cell, row)) for row in projected_rows]


def walk_order(walk) -> tuple:
    edge_keys = [(edge["predicate"], edge["source"]) for edge in walk[1::2]]
    return (
        [node["name"] for node in walk[::2]],
        edge_keys,
        [node["ontology_id"] for node in walk[::2]],
    )


def _resolve_parameter(token: str, params: dict) -> str | None:
    return params[token[1:]] if token[0] == "$" else token.strip("'")


def _format_cell(cell: str | list) -> str:
    return (
        cell
        if isinstance(cell, str)
        else "|".join(item for item in cell if item is not None)
    )
