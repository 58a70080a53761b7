"""Purchasing plans: requisitions, purchase orders, receipts and suppliers."""
