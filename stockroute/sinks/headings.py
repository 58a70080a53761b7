"""Human-readable headings that keep column labels consistent across reports."""

# Headings that cannot be derived from the column name.
HEADING_OVERRIDES = {
    "amount_total": "Order Total",
    "associate_name": "Sales Associate",
    "changed_at": "Date Changed",
    "cover_days": "Days of Cover",
    "created_text": "Created",
    "date_confirmed": "Confirm Date",
    "date_delivery": "Delivery Date",
    "date_order": "Order Date",
    "date_planned": "Planned Date",
    "date_report": "Report Date",
    "order_count": "Number of Orders",
    "order_name": "Order Number",
    "price_unit": "Unit Price",
    "qoh": "Qty on Hand",
    "qty": "Quantity",
    "receipt_ref": "Receipt Number",
    "region_name": "Depot",
    "state": "Status",
    "tmpl_code": "Template Code",
    "tmpl_name": "Product Name",
}

# Words that are not simply capitalised.
WORD_OVERRIDES = {"id": "ID", "to": "to", "uom": "Unit"}


def format_heading(column: str) -> str:
    return HEADING_OVERRIDES.get(column) or " ".join(
        WORD_OVERRIDES.get(word, word.capitalize()) for word in column.split("_")
    )
