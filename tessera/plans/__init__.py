"""Data products: identity crosswalk, form tables, lab staging and the jobs that publish them."""
