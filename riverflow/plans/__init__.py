"""Jobs: operators composed over the tables below one root folder."""
