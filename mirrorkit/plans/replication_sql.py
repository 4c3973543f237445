"""Expected-result SQL (DuckDB) for the replication jobs, used by the tests.

It states each result directly with windows and ``EXISTS`` over the raw
tables, as an independent check of the Spark plans in
:mod:`mirrorkit.plans.replication`. Key columns are masked per table the
same way: ``k_<c>`` holds ``c`` when ``c`` is one of the table's keys.
"""

from __future__ import annotations

from mirrorkit.operators.keys import KEY_SPEC_RESOLUTION_SQL
from mirrorkit.schema import KEYABLE, PAYLOAD

_K = ", ".join(f"k_{c}" for c in KEYABLE)
_KEYABLE_LIST = "[" + ", ".join(f"'{c}'" for c in KEYABLE) + "]"


def _mask(alias: str) -> str:
    return ", ".join(
        f"CASE WHEN list_contains(k.key_columns, '{c}') THEN {alias}.{c} END AS k_{c}" for c in KEYABLE
    )


def _cols(alias: str, cols=PAYLOAD) -> str:
    return ", ".join(f"{alias}.{c}" for c in cols)


def _same(a: str, b: str) -> str:
    return " AND ".join(
        [f"{a}.table_id = {b}.table_id"] + [f"{a}.k_{c} IS NOT DISTINCT FROM {b}.k_{c}" for c in KEYABLE]
    )


_COMMON = f"""
resolved AS ({KEY_SPEC_RESOLUTION_SQL}),
keys AS (
  SELECT table_id, min(key_columns) AS key_columns FROM resolved
  WHERE status = 'ok' AND table_id IS NOT NULL GROUP BY table_id
  HAVING min(key_columns) = max(key_columns)
     AND len(list_filter(min(key_columns), lambda c: NOT list_contains({_KEYABLE_LIST}, c))) = 0),
tv AS (SELECT DISTINCT * FROM table_versions),
newest AS (SELECT table_id, max(version) AS newest, bool_or(has_feed) AS fed FROM tv GROUP BY table_id),
feed AS (SELECT DISTINCT c.* FROM change_rows c JOIN newest n USING (table_id) WHERE c._commit_version <= n.newest),
kfeed AS (SELECT x.*, {_mask('x')} FROM feed x JOIN keys k USING (table_id)
          WHERE x._change_type <> 'update_preimage')"""


def _net(through: str, delete_wins: bool = False) -> str:
    rank = (
        "CASE WHEN _change_type = 'delete' THEN 1 ELSE 0 END"
        if delete_wins
        else "CASE WHEN _change_type = 'delete' THEN 0 ELSE 1 END"
    )
    return f""",
rf AS (SELECT f.* FROM kfeed f JOIN newest n USING (table_id) WHERE f._commit_version <= {through('n.newest')}),
ranked AS (SELECT *, {rank} AS r, max(_commit_version) OVER (PARTITION BY table_id, {_K}) AS top_v FROM rf),
atv AS (SELECT *, max(r) OVER (PARTITION BY table_id, {_K}) AS top_r FROM ranked WHERE _commit_version = top_v),
grp AS (SELECT * FROM atv WHERE r = top_r),
cnt AS (
  SELECT table_id, {_K}, count(DISTINCT ({_cols('grp')}, grp._change_type, grp._commit_timestamp)) AS nd,
         bool_and(_change_type <> 'delete') AS up
  FROM grp GROUP BY ALL),
net_all AS (
  SELECT DISTINCT ON (g.table_id, {_cols('g', [f'k_{c}' for c in KEYABLE])}) g.*, (c.up AND c.nd > 1) AS conflict
  FROM grp g JOIN cnt c ON {_same('g', 'c')})"""


def _newest(c: str) -> str:
    return c


def _half(c: str) -> str:
    return f"({c} // 2)"


def _replica(through) -> str:
    return (
        "WITH "
        + _COMMON
        + _net(through)
        + f""",
base AS (SELECT x.*, {_mask('x')} FROM snapshot_rows x JOIN keys k USING (table_id) WHERE x.snapshot_version = 0),
rng AS (SELECT table_id, newest, {through('newest')} AS through FROM newest WHERE fed),
gaps AS (SELECT DISTINCT v.table_id FROM tv v JOIN rng USING (table_id)
         WHERE v.version >= 1 AND v.version <= rng.through AND NOT v.has_feed),
dups AS (SELECT DISTINCT table_id FROM (SELECT table_id FROM base GROUP BY table_id, {_K} HAVING count(*) > 1)),
conf AS (SELECT DISTINCT table_id FROM net_all WHERE conflict),
ok AS (SELECT table_id, newest, through FROM rng
       WHERE table_id IN (SELECT table_id FROM base)
         AND table_id NOT IN (SELECT table_id FROM gaps)
         AND table_id NOT IN (SELECT table_id FROM dups)
         AND table_id NOT IN (SELECT table_id FROM conf)),
okbase AS (SELECT * FROM base WHERE table_id IN (SELECT table_id FROM ok)),
oknet AS (SELECT * FROM net_all WHERE table_id IN (SELECT table_id FROM ok)),
replica AS (
  SELECT b.table_id, {_K}, {_cols('b')} FROM okbase b
  WHERE NOT EXISTS (SELECT 1 FROM oknet n WHERE {_same('b', 'n')})
  UNION ALL
  SELECT n.table_id, {_K}, {_cols('n')} FROM oknet n WHERE n._change_type IN ('insert', 'update_postimage'))
"""
    )


NET_CHANGES_SQL = (
    "WITH "
    + _COMMON
    + _net(_newest)
    + f"\nSELECT table_id, {', '.join(PAYLOAD)}, _change_type, _commit_version FROM net_all WHERE NOT conflict"
)

NET_CHANGES_DELETE_TIE_SQL = (
    "WITH "
    + _COMMON
    + _net(_newest, delete_wins=True)
    + f"\nSELECT table_id, {', '.join(PAYLOAD)}, _change_type, _commit_version FROM net_all WHERE NOT conflict"
)

CHANGE_CONFLICTS_SQL = (
    "WITH "
    + _COMMON
    + f"""
SELECT table_id, k_rec_id AS rec_id, k_line_no AS line_no, _commit_version,
       count(*) AS changes, list_sort(list(DISTINCT _change_type)) AS change_types
FROM kfeed GROUP BY table_id, {_K}, _commit_version HAVING count(*) > 1
"""
)

MERGE_CHANGES_SQL = _replica(_newest) + f"SELECT table_id, {', '.join(PAYLOAD)} FROM replica"

REPLICA_AS_OF_VERSION_SQL = (
    _replica(_half)
    + f"SELECT r.table_id, ok.through AS as_of_version, {_cols('r')} FROM replica r JOIN ok USING (table_id)"
)

MERGE_METRICS_SQL = _replica(_newest) + f""",
cls AS (
  SELECT n.table_id, n._change_type, EXISTS (SELECT 1 FROM okbase b WHERE {_same('b', 'n')}) AS present
  FROM oknet n),
counts AS (
  SELECT table_id,
         count(*) FILTER (WHERE present AND _change_type <> 'delete') AS u,
         count(*) FILTER (WHERE present AND _change_type = 'delete') AS d,
         count(*) FILTER (WHERE NOT present AND _change_type <> 'delete') AS i
  FROM cls GROUP BY table_id),
bc AS (SELECT table_id, count(*) AS rows_before FROM okbase GROUP BY table_id),
ac AS (SELECT table_id, count(*) AS rows_after FROM replica GROUP BY table_id)
SELECT ok.table_id, CAST(coalesce(bc.rows_before, 0) AS BIGINT) AS rows_before,
       CAST(coalesce(ac.rows_after, 0) AS BIGINT) AS rows_after,
       CAST(coalesce(u, 0) + coalesce(d, 0) + coalesce(i, 0) AS BIGINT) AS num_affected_rows,
       CAST(coalesce(u, 0) AS BIGINT) AS num_updated_rows,
       CAST(coalesce(d, 0) AS BIGINT) AS num_deleted_rows,
       CAST(coalesce(i, 0) AS BIGINT) AS num_inserted_rows
FROM ok LEFT JOIN bc USING (table_id) LEFT JOIN ac USING (table_id) LEFT JOIN counts USING (table_id)
"""

CAPTURE_CHANGES_SQL = _replica(_newest) + f""",
pairs AS (
  SELECT o.table_id, {_cols('o')}, {', '.join(f'n.{c} AS n_{c}' for c in PAYLOAD)}
  FROM okbase o JOIN replica n ON {_same('o', 'n')}
  WHERE ({_cols('o')}) IS DISTINCT FROM ({_cols('n')}))
SELECT n.table_id, {_cols('n')}, 'insert' AS _change_type, ok.newest + 1 AS _commit_version
FROM replica n JOIN ok USING (table_id) WHERE NOT EXISTS (SELECT 1 FROM okbase o WHERE {_same('o', 'n')})
UNION ALL
SELECT o.table_id, {_cols('o')}, 'delete', ok.newest + 1
FROM okbase o JOIN ok USING (table_id) WHERE NOT EXISTS (SELECT 1 FROM replica n WHERE {_same('o', 'n')})
UNION ALL
SELECT p.table_id, {_cols('p')}, 'update_preimage', ok.newest + 1 FROM pairs p JOIN ok USING (table_id)
UNION ALL
SELECT p.table_id, {', '.join(f'p.n_{c}' for c in PAYLOAD)}, 'update_postimage', ok.newest + 1
FROM pairs p JOIN ok USING (table_id)
"""

DELETED_ROWS_LOG_SQL = _replica(_newest) + f"""
SELECT n.table_id, {_cols('n')}, n._commit_version AS deleted_version FROM oknet n
WHERE n._change_type = 'delete' AND EXISTS (SELECT 1 FROM okbase b WHERE {_same('b', 'n')})
"""

STATUS_TOTALS_AFTER_CHANGES_SQL = _replica(_newest) + """
SELECT lower(trim(status)) AS status_norm, count(*) AS rows, count(DISTINCT table_id) AS tables,
       sum(amount) AS total_amount
FROM replica GROUP BY 1
"""

DUPLICATE_KEY_CHECK_SQL = (
    "WITH "
    + _COMMON
    + f""",
ks AS (SELECT x.*, {_mask('x')} FROM snapshot_rows x JOIN keys k USING (table_id))
SELECT table_id, snapshot_version, k_rec_id AS rec_id, k_line_no AS line_no, count(*) AS rows,
       count(DISTINCT ({', '.join(PAYLOAD)})) AS distinct_rows
FROM ks GROUP BY table_id, snapshot_version, {_K} HAVING count(*) > 1
"""
)
