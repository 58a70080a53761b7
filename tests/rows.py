"""Row factories with sensible defaults, so that tests set only the relevant columns. All names are fictional."""

from datetime import date

from stockroute import Period

FRIDAY = date(2024, 1, 19)
FRIDAY_PERIOD = Period.of_day(FRIDAY)
PIECE_UOM = {"uom_name": "Piece", "uom_factor": 1}


def _row_factory(**defaults):
    return lambda **overrides: defaults | overrides


order = _row_factory(
    state="sale",
    partner_id=1,
    user_partner_id=1,
    customer_id=1,
    date_order="2024-01-19",
    date_delivery="2024-01-20",
)
line = _row_factory(order_id=1, product_id=1, product_uom_qty=1, price_unit=10)
partner = _row_factory(
    name="Agent", is_agent=True, profiles=[{"route_id": 1, "route_name": "North"}]
)
product = _row_factory(
    default_code="P",
    tmpl_name="Soap",
    categ_id=1,
    active=True,
    sale_ok=True,
    can_stock=True,
)
category = _row_factory(name="Home")
requisition_line = _row_factory(
    **PIECE_UOM,
    product_id=1,
    requisition_date="2024-01-19 06:00",
    create_date="2024-01-19 06:00",
)
purchase = _row_factory(
    **PIECE_UOM,
    order_id=1,
    order_state="approved",
    partner_id=1,
    product_id=1,
    create_date="2024-01-19 07:00",
    date_planned="2024-01-19 12:00",
)
receipt = _row_factory(
    **PIECE_UOM,
    state="done",
    product_id=1,
    location_id=8,
    location_dest_id=12,
    write_date="2024-01-19 14:00",
)
issue = _row_factory(
    **PIECE_UOM,
    state="done",
    product_id=1,
    location_id=12,
    location_dest_id=9,
    write_date="2024-01-19 15:00",
)
invoice_line = _row_factory(
    **PIECE_UOM,
    invoice_id=1,
    invoice_number="SAJ/1",
    invoice_type="out_invoice",
    invoice_state="open",
    date_invoice="2024-01-19",
    product_id=1,
    quantity=1,
)
bill_line = _row_factory(
    **invoice_line(invoice_type="in_invoice", invoice_number="BILL/1")
)


def price_edit(write_date: str, *prices: str, **overrides) -> dict:
    changes = [{"field_name": "list_price", "new_value": price} for price in prices]
    return {
        "model_name": "Product Template",
        "res_id": 1,
        "write_date": write_date,
        "changes": changes,
    } | overrides
