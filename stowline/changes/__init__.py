"""Apply change requests to an inventory, as if executed sequentially in ``seq`` order."""
