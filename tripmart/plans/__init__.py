"""Jobs that read landed inputs and write the warehouse, and the query entry points.

:mod:`tripmart.plans.warehouse` stores tables; :mod:`tripmart.plans.queries`
answers each question from a folder of landed tables.
"""
