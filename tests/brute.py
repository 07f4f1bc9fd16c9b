"""Plain-Python reference implementations used to check the Spark jobs."""

from __future__ import annotations

import datetime as dt
import json
from collections import defaultdict


def thread_tree(comments: dict) -> dict:
    """comments: id -> (post_id, parent_id).  Returns id -> (id, post, root, depth, status)."""
    out = {}
    for cid, (post, _) in comments.items():
        seen, cur, status, cross = [cid], cid, None, False
        while True:
            parent = comments[cur][1]
            if parent is None:
                break
            if parent not in comments:
                status = "orphan"
                break
            if parent in seen:
                status = "cycle"
                break
            seen.append(parent)
            cur = parent
            cross = cross or comments[parent][0] != post
        if status:
            out[cid] = (cid, post, None, None, status)
        else:
            out[cid] = (cid, post, cur, len(seen) - 1, "cross_post" if cross else "ok")
    return out


def ancestors(comments: dict) -> set:
    out = set()
    for cid in comments:
        seen, cur, d = {cid}, cid, 0
        while True:
            parent = comments[cur][1]
            if parent is None or parent not in comments or parent in seen:
                break
            d += 1
            out.add((cid, parent, d))
            seen.add(parent)
            cur = parent
    return out


def apply_updates(rows: dict, changes: list, columns: list, ts_index: int, col_index: dict) -> dict:
    """rows: key -> list; changes sorted by (changed_at, change_id): (key, at, set_fields, values)."""
    rows = {k: list(v) for k, v in rows.items()}
    for key, at, fields, values in changes:
        if key not in rows:
            continue
        row, altered = rows[key], False
        for c in columns:
            if c in fields:
                if row[col_index[c]] != values[c]:
                    altered = True
                row[col_index[c]] = values[c]
        if altered:
            row[ts_index] = at
    return rows


def cache_aside(ops: list, posts: dict, first_likes: dict, ttl_rebuild: int = 1800) -> set:
    """ops sorted by seq: (seq, ts, op, key, ttl_s, value) for post keys."""
    state, out = {}, set()

    def field(v, k):
        try:
            o = json.loads(v)
        except (TypeError, ValueError):
            return None
        return o.get(k) if isinstance(o, dict) else None

    for seq, ts, op, key, ttl, value in ops:
        if op == "set":
            state[key] = (ts, ttl, "set", value)
            continue
        pid = int(key[5:])
        w = state.get(key)
        if w and (w[1] is None or ts < w[0] + dt.timedelta(seconds=w[1])):
            if w[2] == "set":
                title, likes = field(w[3], "title"), field(w[3], "likes")
                likes = int(likes) if isinstance(likes, (int, float)) else None
            else:
                title, likes = w[3]
            exp = None if w[1] is None else w[0] + dt.timedelta(seconds=w[1])
            out.add((seq, key, pid, "cache", title, likes, exp))
        elif pid in posts:
            n = sum(1 for c in first_likes.get(pid, []) if c <= ts)
            state[key] = (ts, ttl_rebuild, "rebuilt", (posts[pid], n))
            out.add((seq, key, pid, "rebuilt", posts[pid], n, ts + dt.timedelta(seconds=ttl_rebuild)))
        else:
            out.add((seq, key, pid, "missing", None, None, None))
    return out


def group_sets(pairs):
    by = defaultdict(set)
    for k, v in pairs:
        by[k].add(v)
    return by
