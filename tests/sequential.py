"""Row-by-row models of the write jobs: apply each request alone, in seq order.

Written directly from the rules, with plain Python state, to check that the
bulk DataFrame jobs give the same outcomes and tables.
"""

from __future__ import annotations

import datetime as dt

BOOKING_FLOOR = dt.datetime(2017, 9, 2)


def rtrim(s):
    return None if s is None else s.rstrip(" ")


def load_classes(classes, requests):
    stored = {rtrim(c) for c, _ in classes if c is not None}
    out, added = {}, []
    for seq, cid, desc in sorted(requests, key=lambda r: r[0]):
        k = None if cid is None else rtrim(cid).lower()
        if k is None:
            reason = "not_null_class_id"
        elif len(k) > 6:
            reason = "width_class_id"
        elif desc is None:
            reason = "not_null_class_description"
        elif len(desc) > 51:
            reason = "width_class_description"
        elif k in stored:
            reason = "pk_classes"
        else:
            reason = None
            stored.add(k)
            added.append((k, desc))
        out[seq] = (0 if reason is None else -100, reason)
    return out, list(classes) + added


def add_riders(riders, classes, requests, next_id):
    known = {rtrim(c) for c, _ in classes if c is not None}
    out, added = {}, []
    for seq, name, cid in sorted(requests, key=lambda r: r[0]):
        k = None if cid is None else rtrim(cid).lower()
        if name is None:
            res = (-1, "null_name", None)
        elif k is None or len(k) > 6 or k not in known:
            res = (-2, "unknown_class", None)
        elif len(name) > 50:
            res = (-100, "width_name", None)
        elif len(rtrim(name)) <= 4:
            res = (-100, "name_length", None)
        else:
            res = (0, None, next_id)
            added.append((next_id, name, k))
            next_id += 1
        out[seq] = res
    return out, list(riders) + added


def add_sessions(sessions, riders, bikes, requests):
    rider_ids = {r[0] for r in riders}
    bike_ids = {rtrim(b[0]) for b in bikes if b[0] is not None}
    taken = {(rtrim(b), d) for d, _, b, _ in sessions if b is not None and d is not None}
    out, added = {}, []
    for seq, rider, bike, date in sorted(requests, key=lambda r: r[0]):
        b = None if bike is None else rtrim(bike).upper()
        if rider is None:
            reason = "null_rider"
        elif bike is None:
            reason = "null_bike"
        elif date is not None and date < BOOKING_FLOOR:
            reason = "too_early"
        elif rider not in rider_ids:
            reason = "unknown_rider"
        elif b not in bike_ids or len(b) > 6:
            reason = "unknown_bike"
        elif date is None:
            reason = "not_null_session_date"
        elif (b, date) in taken:
            reason = "bike_booked"
        else:
            reason = None
            taken.add((b, date))
            added.append((date, rider, b, 10))
        codes = {None: 0, "null_rider": -1, "null_bike": -2, "too_early": -3, "unknown_rider": -4,
                 "unknown_bike": -5, "not_null_session_date": -100, "bike_booked": -6}
        out[seq] = (codes[reason], reason)
    return out, list(sessions) + added


def update_laps(sessions, requests):
    current = {}
    for d, r, b, laps in sessions:
        k = (r, d, rtrim(b))
        if k in current:
            prev = current[k]
            current[k] = laps if prev is None else (prev if laps is None else max(prev, laps))
        else:
            current[k] = laps
    final, out = {}, {}
    codes = {None: 0, "null_rider": -1, "null_bike": -2, "null_date": -3, "unknown_session": -4,
             "laps_decrease": -5, "min_laps": -100}
    for seq, rider, bike, date, laps in sorted(requests, key=lambda r: r[0]):
        b = None if bike is None else rtrim(bike).upper()
        k = (rider, date, b)
        if rider is None:
            reason = "null_rider"
        elif bike is None:
            reason = "null_bike"
        elif date is None:
            reason = "null_date"
        elif k not in current:
            reason = "unknown_session"
        elif laps is not None and current[k] is not None and laps < current[k]:
            reason = "laps_decrease"
        elif laps is not None and laps < 10:
            reason = "min_laps"
        else:
            reason = None
            current[k] = laps
            final[k] = laps
        out[seq] = (codes[reason], reason)
    table = [(d, r, b, final[(r, d, rtrim(b))] if (r, d, rtrim(b)) in final else laps)
             for d, r, b, laps in sessions]
    return out, table


def remove_riders(riders, sessions, requests):
    alive = {r[0] for r in riders}
    busy = {s[1] for s in sessions}
    removed, out = set(), {}
    for seq, rider, force in sorted(requests, key=lambda r: r[0]):
        if rider is None:
            res = (-1, "null_rider")
        elif rider not in alive:
            res = (-2, "unknown_rider")
        elif rider in busy and force is False:
            res = (-3, "has_sessions")
        elif rider in busy and force is None:
            res = (-100, "fk_session_rider")
        else:
            res = (0, None)
            alive.discard(rider)
            removed.add(rider)
        out[seq] = res
    return (out, [r for r in riders if r[0] not in removed],
            [s for s in sessions if s[1] not in removed])


def remove_classes(classes, riders, sessions, requests):
    alive = {rtrim(c) for c, _ in classes if c is not None}
    gone, out = set(), {}
    for seq, cid in sorted(requests, key=lambda r: r[0]):
        k = None if cid is None else rtrim(cid).lower()
        if k is None:
            res = (-1, "null_class")
        elif len(k) > 6 or k not in alive:
            res = (-2, "unknown_class")
        else:
            res = (0, None)
            alive.discard(k)
            gone.add(k)
        out[seq] = res
    removed_ids = {r[0] for r in riders if r[2] is not None and rtrim(r[2]) in gone}
    return (out, [c for c in classes if c[0] is None or rtrim(c[0]) not in gone],
            [r for r in riders if r[2] is None or rtrim(r[2]) not in gone],
            [s for s in sessions if s[1] not in removed_ids])


def command_log(classes, riders, bikes, sessions, logs, next_id):
    """All six logs in one seq order, each request applied alone to the current tables.

    ``logs`` maps a log name to its rows as tuples in the column order of the
    log tables.  Returns ``(outcomes, classes, riders, sessions, next_id)``
    with outcomes keyed by seq as ``(kind, status, reason, rider_id)``.
    Rows are kept with an alive flag and indexed by key, so each request
    costs time in proportion to the rows it touches.
    """
    from collections import Counter, defaultdict

    class_rows = [[c, d, True] for c, d in classes]
    class_live = Counter(rtrim(c) for c, _ in classes if c is not None)
    class_index = defaultdict(list)
    for i, (c, _, _) in enumerate(class_rows):
        if c is not None:
            class_index[rtrim(c)].append(i)
    rider_rows = [[r, n, c, True] for r, n, c in riders]
    rider_live = Counter(r for r, _, _ in riders)
    rider_index, rider_class_index = defaultdict(list), defaultdict(list)
    for i, (r, _, c, _) in enumerate(rider_rows):
        rider_index[r].append(i)
        if c is not None:
            rider_class_index[rtrim(c)].append(i)
    sess = [[d, r, b, l, True] for d, r, b, l in sessions]
    by_rider, by_key = defaultdict(list), defaultdict(list)
    slots = Counter()

    def index_session(i):
        d, r, b, _, _ = sess[i]
        by_rider[r].append(i)
        if b is not None:
            by_key[(r, d, rtrim(b))].append(i)
            if d is not None:
                slots[(rtrim(b), d)] += 1

    for i in range(len(sess)):
        index_session(i)

    def drop_sessions_of(rider):
        for i in by_rider.get(rider, []):
            if sess[i][4]:
                sess[i][4] = False
                if sess[i][2] is not None and sess[i][0] is not None:
                    slots[(rtrim(sess[i][2]), sess[i][0])] -= 1
        by_rider[rider] = []

    bike_ids = {rtrim(b[0]) for b in bikes if b[0] is not None}
    merged = sorted(((row[0], kind, row) for kind, rows in logs.items() for row in rows), key=lambda x: x[0])
    out = {}
    for seq, kind, row in merged:
        rid = None
        if kind == "class_requests":
            _, cid, desc = row[:3]
            k = None if cid is None else rtrim(cid).lower()
            if k is None:
                reason = "not_null_class_id"
            elif len(k) > 6:
                reason = "width_class_id"
            elif desc is None:
                reason = "not_null_class_description"
            elif len(desc) > 51:
                reason = "width_class_description"
            elif class_live[k] > 0:
                reason = "pk_classes"
            else:
                reason = None
                class_rows.append([k, desc, True])
                class_index[k].append(len(class_rows) - 1)
                class_live[k] += 1
            status = 0 if reason is None else -100
        elif kind == "rider_requests":
            _, name, cid = row[:3]
            k = None if cid is None else rtrim(cid).lower()
            if name is None:
                status, reason = -1, "null_name"
            elif k is None or len(k) > 6 or class_live[k] <= 0:
                status, reason = -2, "unknown_class"
            elif len(name) > 50:
                status, reason = -100, "width_name"
            elif len(rtrim(name)) <= 4:
                status, reason = -100, "name_length"
            else:
                status, reason, rid = 0, None, next_id
                rider_rows.append([next_id, name, k, True])
                rider_index[next_id].append(len(rider_rows) - 1)
                rider_class_index[k].append(len(rider_rows) - 1)
                rider_live[next_id] += 1
                next_id += 1
        elif kind == "session_requests":
            _, rider, bike, date = row[:4]
            b = None if bike is None else rtrim(bike).upper()
            if rider is None:
                reason = "null_rider"
            elif bike is None:
                reason = "null_bike"
            elif date is not None and date < BOOKING_FLOOR:
                reason = "too_early"
            elif rider_live[rider] <= 0:
                reason = "unknown_rider"
            elif b not in bike_ids or len(b) > 6:
                reason = "unknown_bike"
            elif date is None:
                reason = "not_null_session_date"
            elif slots[(b, date)] > 0:
                reason = "bike_booked"
            else:
                reason = None
                sess.append([date, rider, b, 10, True])
                index_session(len(sess) - 1)
            status = {None: 0, "null_rider": -1, "null_bike": -2, "too_early": -3, "unknown_rider": -4,
                      "unknown_bike": -5, "not_null_session_date": -100, "bike_booked": -6}[reason]
        elif kind == "lap_requests":
            _, rider, bike, date, laps = row[:5]
            b = None if bike is None else rtrim(bike).upper()
            match = [i for i in by_key.get((rider, date, b), []) if sess[i][4]] \
                if None not in (rider, bike, date) else []
            present = [sess[i][3] for i in match if sess[i][3] is not None]
            current = max(present) if present else None
            if rider is None:
                reason = "null_rider"
            elif bike is None:
                reason = "null_bike"
            elif date is None:
                reason = "null_date"
            elif not match:
                reason = "unknown_session"
            elif laps is not None and current is not None and laps < current:
                reason = "laps_decrease"
            elif laps is not None and laps < 10:
                reason = "min_laps"
            else:
                reason = None
                for i in match:
                    sess[i][3] = laps
            status = {None: 0, "null_rider": -1, "null_bike": -2, "null_date": -3, "unknown_session": -4,
                      "laps_decrease": -5, "min_laps": -100}[reason]
        elif kind == "rider_removals":
            _, rider, force = row[:3]
            busy = rider is not None and any(sess[i][4] for i in by_rider.get(rider, []))
            if rider is None:
                status, reason = -1, "null_rider"
            elif rider_live[rider] <= 0:
                status, reason = -2, "unknown_rider"
            elif busy and force is False:
                status, reason = -3, "has_sessions"
            elif busy and force is None:
                status, reason = -100, "fk_session_rider"
            else:
                status, reason = 0, None
                for i in rider_index[rider]:
                    rider_rows[i][3] = False
                rider_live[rider] = 0
                drop_sessions_of(rider)
        else:
            _, cid = row[:2]
            k = None if cid is None else rtrim(cid).lower()
            if k is None:
                status, reason = -1, "null_class"
            elif len(k) > 6 or class_live[k] <= 0:
                status, reason = -2, "unknown_class"
            else:
                status, reason = 0, None
                for i in class_index[k]:
                    class_rows[i][2] = False
                class_live[k] = 0
                gone = set()
                for i in rider_class_index[k]:
                    if rider_rows[i][3]:
                        rider_rows[i][3] = False
                        rider_live[rider_rows[i][0]] -= 1
                        gone.add(rider_rows[i][0])
                for r in gone:
                    drop_sessions_of(r)
        out[seq] = (kind, status, reason, rid)
    return (out, [tuple(c[:2]) for c in class_rows if c[2]], [tuple(r[:3]) for r in rider_rows if r[3]],
            [tuple(s[:4]) for s in sess if s[4]], next_id)
