"""The twelve finance, customer and merchant marts.

Refunds have negative amounts, so a sum over all rows is net and a sum over purchases is gross.
Facts are aggregated before being joined to dimensions, which avoids join skew from large chains
and company accounts. Every mart is a lazy plan and can be published as a view.
"""
