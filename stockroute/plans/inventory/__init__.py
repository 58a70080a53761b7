"""Inventory jobs: stock on hand, outstanding customer orders and replenishment."""
