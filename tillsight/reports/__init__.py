"""Warehouse reports on payment performance, losses and merchant profitability."""
