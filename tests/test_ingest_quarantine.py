"""Loading a raw CSV extract: malformed and rule-breaking lines are set aside with
a reason, exact repeats count once, and the clean table keeps the rest."""

from __future__ import annotations

from stockflow.sources import ingest as ing

HEADER = (
    "inventory_id,item,store,brand,vendor_number,vendor_name,po_number,po_date,"
    "receiving_date,invoice_date,pay_date,purchase_price,quantity,pay_amount"
)
# Made-up order lines for the test; the last five each break one rule.
LINES = [
    "A_1,A,1,1,7,Vendor Seven,100,2025-01-02,2025-01-05,2025-01-06,2025-01-20,2.5,10,25.0",
    "A_1,A,1,1,7,Vendor Seven,100,2025-01-02,2025-01-05,2025-01-06,2025-01-20,2.5,10,25.0",
    "A_1,A,1,1,7,Vendor Seven,101,2025-01-09,\\N,\\N,\\N,2.5,4,10.0",
    "B_1,B,1,1,7,Vendor Seven,102,2025-13-40,2025-01-05,2025-01-06,2025-01-20,2.5,10,25.0",
    "B_1,B,1,1,7,Vendor Seven,103,2025-01-02,2025-01-05,2025-01-06,2025-01-20,2.5,ten,25.0",
    "\\N,B,1,1,7,Vendor Seven,104,2025-01-02,2025-01-05,2025-01-06,2025-01-20,2.5,10,25.0",
    "B_1,B,1,1,7,Vendor Seven,105,2025-01-02,2025-01-05,2025-01-06,2025-01-20,2.5,0,0.0",
    "B_1,B,1,1,7,Vendor Seven,106,2025-01-10,2025-01-05,2025-01-06,2025-01-20,2.5,3,7.5",
]


def test_purchase_order_quarantine(spark, tmp_path):
    folder = tmp_path / "extract"
    (folder / "purchase_orders.csv").mkdir(parents=True)
    (folder / "purchase_orders.csv" / "part-0.csv").write_text("\n".join([HEADER, *LINES]) + "\n")
    clean, rejected = ing.clean_purchase_orders(ing.read_raw(spark, str(folder), "purchase_orders", "csv"))
    assert sorted(r["po_number"] for r in clean.collect()) == [100, 101]
    reasons = {r["po_number"]: r[ing.REASON] for r in rejected.collect() if r["po_number"] is not None}
    assert reasons == {
        102: "unparseable",
        103: "unparseable",
        104: "missing inventory_id",
        105: "quantity below 1",
        106: "received before ordered",
    }
    assert rejected.count() == 5
