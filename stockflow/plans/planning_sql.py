"""Reference SQL for the jobs that match deliveries to orders, in DuckDB's dialect, for testing."""

from __future__ import annotations

DELIVERY_MATCHING_SQL = """
WITH arrived AS (SELECT DISTINCT * FROM deliveries)
SELECT po.vendor_number, po.po_number, po.inventory_id, CAST(po.ordered AS BIGINT) AS ordered,
       CAST(coalesce(sum(d.quantity), 0) AS BIGINT) AS delivered,
       min(d.delivery_date) AS first_delivery, max(d.delivery_date) AS last_delivery,
       CAST(greatest(po.ordered - coalesce(sum(d.quantity), 0), 0) AS BIGINT) AS missing, po.paid,
       po.paid * greatest(po.ordered - coalesce(sum(d.quantity), 0), 0) / nullif(po.ordered, 0) AS paid_not_delivered
FROM (SELECT vendor_number, po_number, inventory_id, sum(quantity) AS ordered,
             coalesce(sum(pay_amount) FILTER (pay_date IS NOT NULL), 0) AS paid
      FROM (SELECT DISTINCT * FROM purchase_orders) GROUP BY ALL) po
LEFT JOIN arrived d USING (vendor_number, po_number, inventory_id)
GROUP BY po.vendor_number, po.po_number, po.inventory_id, po.ordered, po.paid"""

VENDOR_FILL_RATE_SQL = f"""
WITH items AS ({DELIVERY_MATCHING_SQL})
SELECT vendor_number, count(*) AS order_items, CAST(sum(ordered) AS BIGINT) AS ordered_units,
       CAST(sum(ordered - missing) AS BIGINT) AS filled_units, sum(ordered - missing) / nullif(sum(ordered), 0) AS fill_rate,
       count(*) FILTER (missing = 0) / count(*) AS complete_share
FROM items SEMI JOIN (FROM purchase_orders WHERE receiving_date IS NOT NULL) USING (vendor_number, po_number, inventory_id)
GROUP BY vendor_number"""

ALL = {"delivery_matching": DELIVERY_MATCHING_SQL, "vendor_fill_rate": VENDOR_FILL_RATE_SQL}
