"""DataFrame transformations that are independent of storage paths and can be used on their own."""
