"""Tables updated incrementally from deliveries and changes, and historical schedule views."""
