"""Where data comes from and goes to: table folders, JSON Lines files, the warehouse tables and scratch folders."""
