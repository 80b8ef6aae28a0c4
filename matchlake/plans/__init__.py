"""Plans that store tables: landing, the warehouse build, incremental loads, daily refresh."""
