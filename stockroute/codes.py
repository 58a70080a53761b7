"""ERP codes for locations, states and document types."""

# Stock locations.
CUSTOMER_LOCATION_ID = 9
MAIN_STORE_LOCATION_ID = 12
CROSS_DOCK_LOCATION_ID = 13
ANNEX_LOCATION_ID = 61
STORE_LOCATION_IDS = (MAIN_STORE_LOCATION_ID, ANNEX_LOCATION_ID)
SITE_LOCATION_IDS = (MAIN_STORE_LOCATION_ID, CROSS_DOCK_LOCATION_ID, ANNEX_LOCATION_ID)

# Sale order states.
CONFIRMED_STATES = ("sale", "progress", "done")
BOOKED_STATES = ("sale", "done")
DISPATCH_STATES = ("progress", "done")
UNCONFIRMED_STATES = ("draft", "sent")
LOST_STATES = ("cancel", "rejected")

# Sale and purchase orders in these states are not being processed.
INACTIVE_STATES = ("draft", "cancel")

# Invoice types, and the states in which an invoice is posted to the ledger.
CUSTOMER_INVOICE = "out_invoice"
CREDIT_NOTE = "out_refund"
SUPPLIER_BILL = "in_invoice"
POSTED_STATES = ("open", "paid")

# Audit log names for the two record types that hold prices, and for the template's price field.
PRODUCT_TEMPLATE = "Product Template"
PRICELIST_ITEM = "Pricelist item"
LIST_PRICE = "list_price"
