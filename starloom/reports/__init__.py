"""Reports on sales, products and customers.

Duplicate rows are included, sums ignore nulls and default to 0, and null keys form their own group.

Plain window functions are used only after aggregating to days, months or years, which bounds the
partition size. Anything ordered by product, customer or order uses ``operators.ordering``.
"""
