"""Expected-result SQL (DuckDB) for replays, batch catch-up and table edits.

These state results by brute force — every table at every version, every
key against every earlier change — as a check of the Spark plans, which
carry state forward with one window per key instead.
"""

from __future__ import annotations

from mirrorkit.plans.replication_sql import _K, _cols, _half, _newest, _replica, _same
from mirrorkit.schema import KEYABLE, PAYLOAD

_KB = ", ".join(f"b.k_{c}" for c in KEYABLE)

VERSION_REPLAY_SQL = _replica(_newest).replace(
    "replica AS (", "oknet_feed AS (SELECT * FROM kfeed WHERE table_id IN (SELECT table_id FROM ok)),\nreplica AS ("
) + f""",
vs AS (SELECT table_id, unnest(range(0, newest + 1)) AS version FROM ok),
ch AS (SELECT table_id, {_K}, _commit_version, max(CASE WHEN _change_type <> 'delete' THEN 1 ELSE 0 END) AS up
       FROM oknet_feed GROUP BY ALL),
st AS (SELECT vs.table_id, vs.version, {', '.join(f'ch.k_{c}' for c in KEYABLE)},
              arg_max(ch.up, ch._commit_version) AS last_up
       FROM vs JOIN ch ON ch.table_id = vs.table_id AND ch._commit_version <= vs.version GROUP BY ALL),
per AS (
  SELECT st.table_id, st.version,
         sum(st.last_up) AS ups,
         count(*) FILTER (WHERE EXISTS (SELECT 1 FROM okbase b WHERE {_same('b', 'st')})) AS touched
  FROM st GROUP BY ALL),
bc AS (SELECT table_id, count(*) AS n FROM okbase GROUP BY table_id)
SELECT vs.table_id, vs.version,
       CAST(coalesce(bc.n, 0) - coalesce(per.touched, 0) + coalesce(per.ups, 0) AS BIGINT) AS rows
FROM vs LEFT JOIN per USING (table_id, version) LEFT JOIN bc USING (table_id)
"""

CATCH_UP_IN_BATCHES_SQL = _replica(_newest) + f""",
kb AS (SELECT *, CAST(ceil(_commit_version / 5) AS INTEGER) AS batch,
              CASE WHEN _change_type <> 'delete' THEN 1 ELSE 0 END AS up
       FROM kfeed WHERE table_id IN (SELECT table_id FROM ok)),
bs AS (SELECT table_id, newest, CAST(unnest(range(1, CAST(ceil(newest / 5) AS BIGINT) + 1)) AS INTEGER) AS batch
       FROM ok WHERE newest > 0),
inb AS (SELECT table_id, {_K}, batch, arg_max(up, _commit_version * 2 + up) AS up FROM kb GROUP BY ALL),
prior AS (
  SELECT i.table_id, {', '.join(f'i.k_{c}' for c in KEYABLE)}, i.batch, i.up,
         (SELECT arg_max(p.up, p._commit_version * 2 + p.up) FROM kb p
           WHERE {_same('p', 'i')} AND p.batch < i.batch) AS prev_up
  FROM inb i),
cls AS (
  SELECT p.*, CASE WHEN p.prev_up IS NOT NULL THEN p.prev_up = 1
                   ELSE EXISTS (SELECT 1 FROM okbase b WHERE {_same('b', 'p')}) END AS before
  FROM prior p),
per_batch AS (
  SELECT table_id, batch,
         count(*) FILTER (WHERE before AND up = 1) AS u,
         count(*) FILTER (WHERE before AND up = 0) AS d,
         count(*) FILTER (WHERE NOT before AND up = 1) AS i
  FROM cls GROUP BY ALL),
bc AS (SELECT table_id, count(*) AS n FROM okbase GROUP BY table_id)
SELECT bs.table_id, bs.batch, CAST((bs.batch - 1) * 5 AS BIGINT) AS from_version,
       least(CAST(bs.batch * 5 AS BIGINT), bs.newest) AS to_version,
       CAST(coalesce(u, 0) AS BIGINT) AS num_updated_rows, CAST(coalesce(d, 0) AS BIGINT) AS num_deleted_rows,
       CAST(coalesce(i, 0) AS BIGINT) AS num_inserted_rows,
       CAST(coalesce(bc.n, 0) + sum(coalesce(i, 0) - coalesce(d, 0))
            OVER (PARTITION BY bs.table_id ORDER BY bs.batch) AS BIGINT) AS rows_after
FROM bs LEFT JOIN per_batch USING (table_id, batch) LEFT JOIN bc USING (table_id)
"""

_STAND_IN = f""",
unfed AS (SELECT table_id, newest FROM newest WHERE NOT fed),
stand_in AS (
  SELECT r.table_id, {_cols('r')}, ok.newest + 1 AS _commit_version FROM replica r JOIN ok USING (table_id)
  UNION ALL
  SELECT s.table_id, {_cols('s')}, u.newest + 1 FROM snapshot_rows s
  JOIN unfed u ON u.table_id = s.table_id AND u.newest = s.snapshot_version)
"""

_SETTLED = ", ".join("'settled'" if c == "status" else c for c in PAYLOAD)

DML_UPDATE_CHANGES_SQL = _replica(_newest) + _STAND_IN + f"""
SELECT table_id, {', '.join(PAYLOAD)}, 'update_preimage' AS _change_type, _commit_version
FROM stand_in WHERE lower(trim(status)) = 'pending'
UNION ALL
SELECT table_id, {_SETTLED}, 'update_postimage', _commit_version
FROM stand_in WHERE lower(trim(status)) = 'pending'
"""

DML_DELETE_CHANGES_SQL = _replica(_newest) + _STAND_IN + f"""
SELECT table_id, {', '.join(PAYLOAD)}, 'delete' AS _change_type, _commit_version
FROM stand_in WHERE amount < 0
"""

# Both the half-way and the newest replica, each as its own nested query.
_BOTH = f"""
half_ok AS ({_replica(_half)} SELECT table_id, through AS from_version FROM ok),
half_rows AS ({_replica(_half)} SELECT * FROM replica),
new_ok AS ({_replica(_newest)} SELECT table_id, through AS to_version FROM ok),
new_rows AS ({_replica(_newest)} SELECT * FROM replica),
both_ok AS (SELECT * FROM half_ok JOIN new_ok USING (table_id)),
o AS (SELECT * FROM half_rows WHERE table_id IN (SELECT table_id FROM both_ok)),
n AS (SELECT * FROM new_rows WHERE table_id IN (SELECT table_id FROM both_ok))"""

EGRESS_COMPARISON_SQL = f"""
WITH {_BOTH},
full_rows AS (SELECT table_id, count(*) AS c FROM n GROUP BY table_id),
inc AS (
  SELECT b.table_id, count(*) AS c FROM both_ok b JOIN change_rows r ON r.table_id = b.table_id
  WHERE r._commit_version > b.from_version AND r._commit_version <= b.to_version GROUP BY b.table_id)
SELECT b.table_id, CAST(coalesce(f.c, 0) AS BIGINT) AS full_copy_rows, CAST(coalesce(i.c, 0) AS BIGINT) AS incremental_rows,
       CASE WHEN coalesce(f.c, 0) > 0 THEN 1 - coalesce(i.c, 0) / f.c END AS saving
FROM both_ok b LEFT JOIN full_rows f USING (table_id) LEFT JOIN inc i USING (table_id)
"""

SNAPSHOT_DIFF_BETWEEN_VERSIONS_SQL = f"""
WITH {_BOTH},
pairs AS (
  SELECT o.table_id, {_cols('o')}, {', '.join(f'n.{c} AS n_{c}' for c in PAYLOAD)}
  FROM o JOIN n ON {_same('o', 'n')}
  WHERE ({_cols('o')}) IS DISTINCT FROM ({_cols('n')})),
diff AS (
  SELECT n.table_id, {_cols('n')}, 'insert' AS _change_type FROM n
  WHERE NOT EXISTS (SELECT 1 FROM o WHERE {_same('o', 'n')})
  UNION ALL
  SELECT o.table_id, {_cols('o')}, 'delete' FROM o WHERE NOT EXISTS (SELECT 1 FROM n WHERE {_same('o', 'n')})
  UNION ALL
  SELECT p.table_id, {_cols('p')}, 'update_preimage' FROM pairs p
  UNION ALL
  SELECT p.table_id, {', '.join(f'p.n_{c}' for c in PAYLOAD)}, 'update_postimage' FROM pairs p)
SELECT d.table_id, b.from_version, b.to_version, {_cols('d')}, d._change_type
FROM diff d JOIN both_ok b USING (table_id)
"""
