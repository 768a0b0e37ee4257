"""Jobs that build the silver layer and the marts."""
