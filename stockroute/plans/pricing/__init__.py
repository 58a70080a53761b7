"""Pricing plans: product costs, selling prices, margins and price change audits."""
