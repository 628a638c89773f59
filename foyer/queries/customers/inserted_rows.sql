SELECT * FROM booking_changes WHERE change_action = 'INSERT'
