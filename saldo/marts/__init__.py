"""The daily turnover and balance marts and the monthly trial balance (form 101).

``opening``, ``turnover``, ``balances`` and ``trial_balance`` contain the DataFrame transformations.
``jobs`` and ``late_postings`` run them against a warehouse and handle persistence and audit logging.
"""
