"""Analysis of order-level exports, which contain totals and payments but no product or buyer data."""
