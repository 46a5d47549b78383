SELECT * EXCLUDE (msg_time, msg_value, payload) FROM {{parsed_messages}}
