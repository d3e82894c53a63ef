SELECT unnest(['call_center', 'social_media', 'website']) AS channel
