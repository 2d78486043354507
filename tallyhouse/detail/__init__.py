"""Analysis of the detail order sheet (one product per order), along with traffic and the product catalog.

Metrics use one of two separate populations. Sales and customer metrics count *valid* orders, which are neither
refunded nor cancelled and have a non-null amount. Refund and fulfilment metrics count *all* clean orders.
"""
