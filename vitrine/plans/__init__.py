"""Table builders: the cleaned layer (``silver``), the marts (``gold``),
dashboard queries (``dashboard``) and the layered refresh jobs (``refresh``)."""
