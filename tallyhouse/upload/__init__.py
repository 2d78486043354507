"""Analysis of merchant uploads at line grain, where an order may have many lines.

Uploads are parsed more leniently than the order sheet, only full-row duplicates are dropped, and
orders are counted by distinct id.
"""
