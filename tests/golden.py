"""Hand-computed request cases and their expected daily usage under both rule sets.

Each case is one request with customer_id = case number, no request id,
server_time 2024-01-01T00:00:00Z and user_index 0. A contribution is
(type, actions, values), a value is (type, Value, occurrences), an expected
row is (kind, value, cnt, ops).
"""

from __future__ import annotations

NAN = float("nan")
INF = float("inf")

# (operations, contrib, expected strict, expected permissive); None for "same as strict".
CASES = {
    1: (2, [(1, 1, [(1, "open", 3), (1, "buy", 1)])], [(1, "open", 3, 6.0), (1, "buy", 1, 2.0)], None),
    2: (5, [(1, 0, [(1, "open", 2)])], [], [(1, "open", 2, 10.0)]),
    3: (3, [(2, 0, [(2, "home", 2)])], [(2, "home", 2, 6.0)], None),
    4: (8, [(3, 0, [(3, "age", 1), (4, "locale", 3)])], [(3, "age", 1, 2.0), (4, "locale", 3, 6.0)], None),
    5: (8, [(3, 1, [(3, "age", 1), (9, "x", 3)])], [(3, "age", 1, 2.0)], None),
    6: (4, [(1, 1, [(3, "age", 1), (2, "home", 1)])], [], [(3, "age", 1, 2.0), (2, "home", 1, 4.0)]),
    7: (8, [(3, 1, [(3, "a", 3), (3, "b", -1)])], [(3, "a", 3, 6.0), (3, "b", -1, -2.0)],
        [(3, "a", 3, 12.0), (3, "b", -1, -4.0)]),
    8: (8, [(3, 1, [(3, "a", 0)])], [(3, "a", 0, None)], [(3, "a", 0, NAN)]),
    9: (8, [(3, 1, [(3, "a", 2), (3, "b", -2)])], [(3, "a", 2, 4.0), (3, "b", -2, -4.0)],
        [(3, "a", 2, INF), (3, "b", -2, -INF)]),
    10: (8, [(3, 1, [(3, "a", 0)]), (3, 1, [(3, "a", 1)])], [(3, "a", 1, 8.0)], [(3, "a", 1, NAN)]),
    11: (8, [(3, 1, [(3, "a", 1)]), (3, 1, [(3, "a", 1), (3, "b", 3)])], [(3, "a", 2, 10.0), (3, "b", 3, 6.0)], None),
    12: (1, None, [], None),
    13: (1, [], [], None),
    14: (1, [(1, 1, None), (1, 1, []), (1, 1, [(1, "open", 1)])], [(1, "open", 1, 1.0)], None),
    15: (1, [(9, 1, [(1, "open", 1)])], [], None),
    16: (1, [(1, 1, [(1, "a", 1), (1, "a", 1), (1, "A", 1)])], [(1, "a", 2, 2.0), (1, "A", 1, 1.0)], None),
    17: (100000, [(1, 1, [(1, "a", 100000)])], [(1, "a", 100000, 1e10)], None),
    18: (8, [(3, 1, [(3, "a", 2000000000), (3, "b", 2000000000)])],
         [(3, "a", 2000000000, 4.0), (3, "b", 2000000000, 4.0)], None),
}

SERVER_TIME = 1704067200000


def request_rows():
    rows = []
    for case, (operations, contrib, _, _) in CASES.items():
        nested = None
        if contrib is not None:
            nested = [
                {
                    "type": t,
                    "user_index": 0,
                    "actions": actions,
                    "values": None if values is None else [
                        {"type": vt, "Value": name, "occurrences": occ} for vt, name, occ in values
                    ],
                }
                for t, actions, values in contrib
            ]
        rows.append((None, SERVER_TIME, case, nested, operations))
    return rows


def expected(rules: str):
    out = []
    for case, (_, _, strict, permissive) in CASES.items():
        rows = strict if rules == "strict" or permissive is None else permissive
        out.extend((case, kind, value, cnt, ops) for kind, value, cnt, ops in rows)
    return out
