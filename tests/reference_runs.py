"""Plain-Python run labelling used as a brute-force check of the Spark operators."""

from __future__ import annotations

from collections import defaultdict


def label(rows, key="probe_id", time="timestamp_utc", tiebreak="ingestion_id", value="raw_temp_c", ties="range"):
    """Returns {tiebreak value: (start, run_id, run_length)} for dict rows."""
    by_key = defaultdict(list)
    for r in rows:
        by_key[r[key]].append(r)
    out = {}
    for _, rs in by_key.items():
        rs.sort(key=lambda r: (r[time] is not None, r[time], r[tiebreak]))
        starts = []
        prev = object()
        for i, r in enumerate(rs):
            v = r[value]
            s = 0 if (i > 0 and v is not None and v == prev) else 1
            starts.append(s)
            prev = v
        ids = []
        if ties == "range":
            cum = 0
            i = 0
            while i < len(rs):
                j = i
                while j < len(rs) and rs[j][time] == rs[i][time]:
                    j += 1
                cum += sum(starts[i:j])
                ids.extend([cum] * (j - i))
                i = j
        else:
            cum = 0
            for s in starts:
                cum += s
                ids.append(cum)
        lengths = defaultdict(int)
        for r, rid in zip(rs, ids):
            if r[value] is not None:
                lengths[rid] += 1
        for r, s, rid in zip(rs, starts, ids):
            out[r[tiebreak]] = (s, rid, lengths[rid] or None)
    return out
