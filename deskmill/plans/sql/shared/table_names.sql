SELECT unnest(['companies', 'contacts', 'tickets', 'time_entries']) AS table_name
