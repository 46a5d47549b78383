-- The instant halfway between the topic's oldest and newest message.
SELECT make_timestamptz((epoch_us(min(msg_time)) + epoch_us(max(msg_time))) // 2) AS cut
FROM topic_messages
