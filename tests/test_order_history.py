"""Past order headers and late edits, against SQL run by DuckDB over the same tables."""

from __future__ import annotations

import duckdb

from ledgerline.plans import analytics_reports

HEADERS = """
with c as (select *, row_number() over (partition by order_id, field order by changed_at, change_id) n
           from '{0}/order_changes.parquet' where changed_at > '2020-01-01'),
f as (select * from c where n = 1)
select o.id, case when p.order_id is null then o.phone_key else p.old_value end,
       case when s.order_id is null then o.order_sum else try_cast(trim(s.old_value) as decimal(18,2)) end,
       case when t.order_id is null then o.status_id else try_cast(trim(t.old_value) as bigint) end
from '{0}/crm_orders.parquet' o
left join f p on p.order_id = o.id and p.field = 'phone_key'
left join f s on s.order_id = o.id and s.field = 'order_sum'
left join f t on t.order_id = o.id and t.field = 'status_id'
where o.created_at <= '2020-01-01'"""

LATE = """
select o.id, count(*), min(changed_at), list_sort(list(distinct field))
from '{0}/order_changes.parquet' c join '{0}/crm_orders.parquet' o on o.id = c.order_id
where changed_at <= '2020-07-01 12:00:00' and old_value is distinct from new_value
  and created_at <= changed_at - interval 6 month
group by o.id"""


def _sorted(rows):
    return sorted((str(tuple(r)) for r in rows))


def _expected(sql, folder):
    connection = duckdb.connect()
    connection.execute("set timezone = 'UTC'")
    return connection.execute(sql.format(folder)).fetchall()


def test_headers_at_a_past_moment(spark, sf001):
    found = analytics_reports.orders_as_of(spark, sf001)
    assert found.dtypes == analytics_reports._orders(spark, sf001).dtypes
    assert _sorted(found.select("id", "phone_key", "order_sum", "status_id").collect()) == _sorted(_expected(HEADERS, sf001))


def test_edits_past_the_restatement_horizon(spark, sf001):
    found = {r.order_id: (r.missed_edits, r.fields) for r in
             analytics_reports.stale_restatement_window(spark, sf001).collect()}
    assert found and found == {i: (n, fields) for i, n, _, fields in _expected(LATE, sf001)}


def test_acquisition_counts_each_customer_once(spark, sf001):
    rows = analytics_reports.customer_acquisition_return(spark, sf001).collect()
    assert len({(r.shop, r.source, r.month) for r in rows}) == len(rows)
    customers = analytics_reports.customer_lifetime_value(spark, sf001).count()
    assert 0 < sum(r.new_customers for r in rows) <= customers
